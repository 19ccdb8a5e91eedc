"""Gap-weighted subsequence kernel (Lodhi et al., 2002) for words and sentences.

Word similarity is based on shared three-letter subsequences, whose weight decays with each skipped
letter. Inserting a letter therefore reduces similarity without eliminating it. Sentence similarity
is the sum of the squared, normalised similarities of all word pairs. Squaring keeps weak matches
between unrelated words from accumulating.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strataledger.llm.arrays import (
    get_string_buffers,
    list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
    string_array,
)
from strataledger.llm.tasks import iter_slices
from strataledger.llm.words import Words

GAP_DECAY = 0.9
MAX_GAPS = 3
FEATURE_BITS = 20
MAX_SENTENCE_WORDS = 32
MIN_SPELLED_LETTERS = 3

_LETTERS_PER_CHUNK = 8_192
_HASH_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
# Maps leetspeak digits and symbols to the letters they replace.
_LEETSPEAK_TABLE = np.frombuffer(bytes.maketrans(b"013457@$", b"oieastas"), np.uint8)


class Sentences:
    """The sentences in a batch of texts, as sets of words normalised to lowercase letters.

    Occurrence ``i`` has ``vocabulary`` index ``word[i]``, sentence index ``sentence[i]`` and text
    index ``text[sentence[i]]``. Words spelled out letter by letter are also added in joined form.
    """

    def __init__(self, texts: pa.Array):
        tokens, token_ids, ends_sentence, doc_ids = _tokenize(texts)
        starts_sentence = _is_sentence_start(doc_ids, ends_sentence)
        sentence_ids = np.cumsum(starts_sentence) - 1

        spelled_starts, spelled_words = _find_spelled_out_words(
            tokens, token_ids, doc_ids
        )
        encoded = pa.concat_arrays([tokens, spelled_words]).dictionary_encode()
        vocab_ids = encoded.indices.to_numpy()
        self.vocabulary: pa.StringArray = encoded.dictionary
        word_ids = np.append(vocab_ids[token_ids], vocab_ids[len(tokens) :])
        pairs = np.sort(
            np.append(sentence_ids, sentence_ids[spelled_starts]) << 32 | word_ids
        )
        pairs = pairs[run_starts(pairs)]
        self.sentence = pairs >> 32
        self.word = pairs & 0xFFFFFFFF
        self.text = doc_ids[starts_sentence].astype(np.int64)
        self.text_count = len(texts)

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum the word values in each sentence."""
        return np.bincount(self.sentence, word_values[self.word], len(self.text))

    def highest(self, sentence_values: np.ndarray, floor: float) -> np.ndarray:
        """Return the maximum sentence value for each text, bounded below by ``floor``."""
        max_values = np.full(self.text_count, float(floor))
        np.maximum.at(max_values, self.text, sentence_values)
        return max_values


class LandmarkIndex:
    """Inverted index from subsequences to landmark words, for fast kernel evaluation."""

    def __init__(self, words: pa.StringArray):
        self.words = words
        word_ids, feature_ids, weights = extract_subsequence_features(words)
        order = np.argsort(feature_ids, kind="stable")
        self._holders = word_ids[order]
        self._weights = weights[order]
        self._offsets = lengths_to_offsets(
            np.bincount(feature_ids, minlength=1 << FEATURE_BITS)
        ).astype("i4")

    def __len__(self) -> int:
        return len(self.words)

    def __reduce__(self) -> tuple:
        return LandmarkIndex, (self.words,)

    def kernel(self, words: pa.StringArray) -> np.ndarray:
        """Return the kernel matrix between ``words`` and the landmarks."""
        return np.concatenate(list(self.kernel_rows(words)))

    def kernel_rows(self, words: pa.StringArray) -> Iterator[np.ndarray]:
        """Yield the kernel matrix between ``words`` and the landmarks in chunks of rows."""
        yield np.zeros((0, len(self)), np.float32)
        for chunk in iter_slices(words, _LETTERS_PER_CHUNK):
            word_ids, feature_ids, weights = extract_subsequence_features(words[chunk])
            starts = self._offsets[feature_ids]
            counts = self._offsets[feature_ids + 1] - starts
            matched = np.flatnonzero(counts)
            counts = counts[matched]
            postings = concat_ranges(starts[matched], counts)
            flat_idx = (
                np.repeat(word_ids[matched] * len(self), counts)
                + self._holders[postings]
            )
            products = np.repeat(weights[matched], counts) * self._weights[postings]
            n_rows = chunk.stop - chunk.start
            cosines = np.bincount(flat_idx, products, n_rows * len(self)).astype(
                np.float32
            )
            yield np.square(cosines, out=cosines).reshape(n_rows, len(self))


def extract_subsequence_features(words: pa.StringArray) -> list[np.ndarray]:
    """Return sparse unit vectors of hashed subsequences as ``word_ids, feature_ids, weights``.

    Each word is padded with a space on both sides, so subsequences capture word boundaries.
    """
    padded = pc.binary_join_element_wise(" ", words, " ", "")
    codepoints = np.frombuffer(
        get_string_buffers(padded)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    char_to_word = parent_indices(pc.utf8_length(padded).to_numpy())
    hashes = (codepoints * codepoints + codepoints) * _HASH_FACTORS[:, None]
    keys = []
    for gaps in range(MAX_GAPS + 1):
        last = gaps + 2
        positions = np.flatnonzero(char_to_word[:-last] == char_to_word[last:])
        endpoint_hash = hashes[0, positions] + hashes[2, positions + last]
        base_key = char_to_word[positions] << (FEATURE_BITS + 2) | gaps
        for middle in range(1, last):
            keys.append(
                base_key
                | (endpoint_hash + hashes[1, positions + middle])
                >> (32 - FEATURE_BITS)
                << 2
            )
    keys = np.sort(np.concatenate(keys))
    starts = run_starts(keys >> 2)
    weights = np.add.reduceat((GAP_DECAY ** np.arange(MAX_GAPS + 1))[keys & 3], starts)
    keys = keys[starts] >> 2
    word_ids = keys >> FEATURE_BITS
    feature_ids = keys & ((1 << FEATURE_BITS) - 1)
    return [
        word_ids,
        feature_ids,
        weights / np.sqrt(np.bincount(word_ids, weights * weights))[word_ids],
    ]


def _tokenize(
    texts: pa.Array,
) -> tuple[pa.StringArray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the normalised tokens, plus each word's token id, sentence-end flag and text index."""
    words = Words(pc.replace_substring(texts, "\n", ". "))
    encoded = words.strings.dictionary_encode()
    token_ids = encoded.indices.to_numpy()
    data, offsets = get_string_buffers(encoded.dictionary)
    lowercased = pc.utf8_lower(
        string_array(offsets, _blank_repeated_letters(_LEETSPEAK_TABLE[data], offsets))
    )
    ends_sentence = np.isin(data[offsets[1:] - 1], list(b".!?"))[token_ids]
    doc_ids = np.repeat(np.arange(len(texts), dtype=np.int32), words.counts)
    return (
        pc.replace_substring_regex(lowercased, r"\PL+", ""),
        token_ids,
        ends_sentence,
        doc_ids,
    )


def _is_sentence_start(doc_ids: np.ndarray, ends_sentence: np.ndarray) -> np.ndarray:
    starts = run_starts(doc_ids, np.cumsum(ends_sentence) - ends_sentence)
    return (
        concat_ranges(0, np.diff(starts, append=len(doc_ids))) % MAX_SENTENCE_WORDS == 0
    )


def _blank_repeated_letters(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Blank all but the first character of each run of 3+ identical ASCII characters in a word."""
    is_repeat = np.zeros(len(data) + 1, bool)
    is_repeat[1:-1] = (data[1:] == data[:-1]) & (data[1:] < 0x80)
    is_repeat[offsets] = False
    repeat_idx = np.flatnonzero(is_repeat[:-1] & is_repeat[1:])
    data[repeat_idx] = data[repeat_idx + 1] = ord(" ")
    return data


def _find_spelled_out_words(
    tokens: pa.StringArray, token_ids: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, pa.StringArray]:
    """Return the start position and joined word for each run of single-letter tokens."""
    letter_idx = np.flatnonzero((pc.utf8_length(tokens).to_numpy() == 1)[token_ids])
    starts = run_starts(letter_idx - np.arange(len(letter_idx)), doc_ids[letter_idx])
    lengths = np.diff(starts, append=len(letter_idx))
    is_long_enough = lengths >= MIN_SPELLED_LETTERS
    word_starts = letter_idx[starts[is_long_enough]]
    lengths = lengths[is_long_enough]
    runs = list_array(
        lengths_to_offsets(lengths),
        tokens.take(token_ids[concat_ranges(word_starts, lengths)]),
    )
    return word_starts, pc.binary_join(runs, "")
