"""Test that the BPE transducer matches tiktoken and that decoding restores the input text."""

from __future__ import annotations

import codecs
import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from strataledger.llm.bpe import PATTERN, Tokenizer, decode_documents, encode_documents
from strataledger.llm.queries import load_standard_ranks
from strataledger.llm.transducer import MergeTransducer, decode_utf8_stream
from tests.llm.corpus import documents
from tests.support import frame, collect_sorted_rows

RANKS = load_standard_ranks()
TOKENIZER = Tokenizer(RANKS)
TIKTOKEN = tiktoken.Encoding(
    "test", pat_str=PATTERN, mergeable_ranks=RANKS, special_tokens={}
)
EDGE_CASE_STRINGS = [
    *"ab e'sltd1.-é中😀 \n\t\x1c\x85\xa0\u2003\u200b\u3000",
    "  ",
    "'ll",
    "<|endoftext|>",
]
EDGE_CASE_BYTES = b"a\x80\x9f\xa0\xbf\xc2\xe0\xe2\xed\xf0\xf4\xff"


def assert_matches_tiktoken(texts: list[str]) -> None:
    tokens = TOKENIZER.encode(pa.array(texts, pa.string()))
    assert tokens.to_pylist() == [TIKTOKEN.encode_ordinary(text) for text in texts]
    assert TOKENIZER.decode(tokens).to_pylist() == texts


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_STRINGS)).map("".join),
        min_size=1,
    )
)
def test_matches_tiktoken_on_arbitrary_text(texts):
    assert_matches_tiktoken(texts)


def test_matches_tiktoken_across_unicode_code_points():
    characters = [chr(code) for code in range(0x34000) if not 0xD800 <= code < 0xE000]
    assert_matches_tiktoken([f"a  {character}'s" for character in characters])


def test_concatenated_tokens_match_tiktoken_with_frequent_state_eviction():
    rng = random.Random(0)
    transducer = MergeTransducer(RANKS, max_arcs=50)
    alpha_tokens = [token for token in RANKS if token.isalpha()]
    for _ in range(2_000):
        piece = b"".join(rng.choices(alpha_tokens, k=rng.randrange(1, 8)))
        tokens = []
        transducer.encode(piece, tokens)
        assert tokens == TIKTOKEN.encode_ordinary(piece.decode())


@pytest.mark.parametrize(
    "unit", [b"a", b"ha", b".", b" ", b"0", "я".encode(), b"international"]
)
def test_lookahead_is_bounded_for_long_pieces(unit):
    transducer, tokens = MergeTransducer(RANKS), []
    transducer.encode(unit * 3_001, tokens)
    assert tokens == TIKTOKEN.encode_ordinary(unit.decode() * 3_001)
    assert transducer.lookahead <= 64


@given(st.lists(st.lists(st.sampled_from(EDGE_CASE_BYTES)).map(bytes)))
def test_streaming_decode_matches_batch_decode(chunks):
    assert "".join(decode_utf8_stream(chunks)) == b"".join(chunks).decode(
        errors="replace"
    )


def test_stream_emits_multibyte_character_on_its_final_token():
    tokens = TIKTOKEN.encode_ordinary("a𓀀é𝔘")
    decoder = codecs.getincrementaldecoder("utf-8")()
    expected = [
        decoder.decode(TIKTOKEN.decode_single_token_bytes(token)) for token in tokens
    ]
    assert "" in expected
    assert list(TOKENIZER.stream(tokens)) == expected


def test_edge_case_rows_round_trip(spark):
    long_text = "Größe 12 𓀀 " * 250_000
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, long_text),
        (5, "\0"),
    ]
    encoded = encode_documents(documents(spark, rows), RANKS)
    assert collect_sorted_rows(encoded) == [
        (key, TIKTOKEN.encode_ordinary(text or "")) for key, text in rows
    ]
    assert collect_sorted_rows(decode_documents(encoded, RANKS)) == [
        (key, text or "") for key, text in rows
    ]


def test_invalid_input_decodes_to_replacement_characters(spark):
    lead_byte_id = RANKS[b"\xe2"]
    ascii_id = RANKS[b"a"]
    rows = [(1, None), (2, [lead_byte_id]), (3, [ascii_id, None, -1, 10**10, ascii_id])]
    decoded = decode_documents(
        frame(spark, "doc_id long, token_ids array<long>", rows), RANKS
    )
    assert collect_sorted_rows(decoded) == [
        (1, ""),
        (2, "\ufffd"),
        (3, "a\ufffd\ufffd\ufffda"),
    ]
    # Synthetic input with a deliberately invalid UTF-8 byte.
    invalid_docs = spark.sql("SELECT 1 AS doc_id, string(X'61FF') AS text")
    encoded = encode_documents(invalid_docs, RANKS, decode_again=True)
    assert collect_sorted_rows(encoded, "decoded") == [("a\ufffd",)]


def test_handles_empty_input(spark):
    assert encode_documents(documents(spark, []), RANKS).count() == 0
