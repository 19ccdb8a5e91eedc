"""Shuffle-free byte-level BPE encoding and decoding of documents.

Text is pre-tokenized with a regex, and each piece is encoded by the transducer. Each distinct
word is encoded only once per batch. The vocabulary is broadcast, and each Python worker caches
its compiled transducer states across tasks.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator, Mapping
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce

from strataledger.llm.arrays import (
    get_string_buffers,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    string_array,
)
from strataledger.llm.documents import doc_id, valid_text
from strataledger.llm.tasks import SLICE_BYTES, map_slices, prepare_session
from strataledger.llm.transducer import MergeTransducer, decode_utf8_stream

# Pre-tokenization pattern for the byte-level vocabularies of the GPT-2 family.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_VOCABULARY_BYTES = 64 << 20
TOKENS_PER_CHUNK = 4_096

# Lookup table of the UTF-8 lead bytes that can start a whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*b"\t\n\v\f\r ", 0xC2, 0xE1, 0xE2, 0xE3]
)
# Letters and digits added after Unicode 16. tiktoken splits them as unassigned characters.
_POST_UNICODE_16_CHARS = (
    "[\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2"
    "\ua7f1\uab6c\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    "\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011df1\U0001246f\U00012475-\U0001247f"
    "\U00012550-\U00012686\U00016ea0-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff"
    "\U00018cd6-\U00018cda\U00018d09-\U000191d2\U0001b123-\U0001b128\U0001b168\U0001d6a6"
    "\U0001df1f-\U0001df24\U0001df2b-\U0001dfff\U0001e6c0-\U0001e6ff\U0002b73a-\U0002b73f"
    "\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U0003fc3f]"
)
_PRETOKENIZER_RE = regex.compile(
    PATTERN.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")
)
_PRETOKENIZER_UNICODE_16_RE = regex.compile(
    regex.sub(
        r"\\p\{[LN]\}", rf"[\g<0>--{_POST_UNICODE_16_CHARS}]", _PRETOKENIZER_RE.pattern
    ),
    regex.VERSION1,
)


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a vocabulary file with one Base64-encoded token and its rank per line."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode_documents(
    docs: DataFrame, ranks: Mapping[bytes, int], decode_again: bool = False
) -> DataFrame:
    """Return ``doc_id, token_ids`` per row; ``decode_again`` adds round-trip text as ``decoded``.

    No special tokens are used. Null or empty text yields no tokens, and long text is encoded in
    linear time without truncation. Ties merge leftmost first. Invalid UTF-8 is replaced with
    U+FFFD. Null and duplicate ids pass through, and empty input produces empty output.
    """
    tokenizer = _broadcast_tokenizer(docs.sparkSession, ranks)

    def encode_batch(batch: pa.RecordBatch) -> dict:
        columns = {
            "doc_id": batch["doc_id"],
            "token_ids": tokenizer.value.encode(batch["text"]),
        }
        if decode_again:
            columns["decoded"] = tokenizer.value.decode(columns["token_ids"])
        return columns

    schema = "doc_id long, token_ids array<int>" + (
        ", decoded string" if decode_again else ""
    )
    return map_slices(docs.select(doc_id(), valid_text()), encode_batch, schema)


def decode_documents(encoded: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode ``doc_id, token_ids`` into ``doc_id, text``.

    A null list decodes to an empty string. Null or unknown tokens and invalid UTF-8 become U+FFFD.
    """
    tokenizer = _broadcast_tokenizer(encoded.sparkSession, ranks)

    def decode_batch(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "text": tokenizer.value.decode(batch["token_ids"]),
        }

    token_ids = coalesce("token_ids", array()).cast("array<long>").alias("token_ids")
    df = encoded.select(doc_id(), token_ids)
    return map_slices(
        df, decode_batch, "doc_id long, text string", "token_ids", SLICE_BYTES // 4
    )


class Tokenizer:
    """Byte-level BPE tokenizer that encodes and decodes Arrow arrays with a fixed vocabulary."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self._ranks = dict(ranks)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        words, text_offsets = _split_before_words(texts)
        words = words.dictionary_encode()
        tokens = []
        word_offsets = [0]
        encode = self._transducer.encode
        has_new_chars = pc.match_substring_regex(
            words.dictionary, _POST_UNICODE_16_CHARS
        ).true_count
        pretokenize = (
            _PRETOKENIZER_UNICODE_16_RE if has_new_chars else _PRETOKENIZER_RE
        ).findall
        for word in words.dictionary.to_numpy(zero_copy_only=False):
            for piece in pretokenize(word):
                encode(piece.encode(), tokens)
            word_offsets.append(len(tokens))
        word = words.indices.to_numpy()
        word_offsets = np.array(word_offsets)
        token_counts = np.diff(word_offsets)[word]
        token_ids = np.array(tokens, np.int32)[
            concat_ranges(word_offsets[word], token_counts)
        ]
        return list_array(lengths_to_offsets(token_counts)[text_offsets], token_ids)

    def decode(self, token_ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text, streaming the tokens in chunks."""
        data, offsets = get_string_buffers(
            self._spellings(token_ids.flatten().fill_null(-1).to_numpy())
        )
        texts = []
        for start, end in pairwise(
            lengths_to_offsets(pc.list_value_length(token_ids).to_numpy())
        ):
            chunk_offsets = [*offsets[start:end:TOKENS_PER_CHUNK], offsets[end]]
            chunks = (data[low:high].tobytes() for low, high in pairwise(chunk_offsets))
            texts.append("".join(decode_utf8_stream(chunks)))
        return pa.array(texts, pa.string())

    def stream(self, token_ids: Iterable[int]) -> Iterator[str]:
        """Decode incrementally, yielding the characters completed by each token."""
        return decode_utf8_stream(
            self._spellings(np.array([token]))[0].as_py() for token in token_ids
        )

    def _spellings(self, ids: np.ndarray) -> pa.Array:
        unknown_id = len(self._tokens) - 1
        return self._tokens.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )

    @cached_property
    def _transducer(self) -> MergeTransducer:
        return MergeTransducer(self._ranks)

    @cached_property
    def _tokens(self) -> pa.Array:
        """Lookup table from token id to bytes, with a final fallback entry for unknown ids."""
        by_rank = {rank: token for token, rank in self._ranks.items()}
        unknown_token = "\N{REPLACEMENT CHARACTER}".encode()
        tokens = [by_rank.get(rank, unknown_token) for rank in range(max(by_rank) + 2)]
        return pa.array(tokens, pa.large_binary())


def _broadcast_tokenizer(spark: SparkSession, ranks: Mapping[bytes, int]) -> Broadcast:
    if sum(len(token) + 8 for token in ranks) > MAX_VOCABULARY_BYTES:
        raise ValueError("The vocabulary is too large to broadcast.")
    prepare_session(spark)
    return spark.sparkContext.broadcast(Tokenizer(ranks))


def _split_before_words(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Split before each space whose next byte cannot start whitespace, always a pre-token boundary.

    Returns the flattened segments of all texts and the index of each text's first segment.
    """
    data, text_starts = get_string_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == 0x20)
    is_boundary[spaces] = ~_IS_WHITESPACE_LEAD_BYTE[data[spaces + 1]]
    is_boundary[text_starts] = True
    boundaries = np.flatnonzero(is_boundary)
    return string_array(boundaries, data), np.searchsorted(boundaries, text_starts)
