"""Byte pair encoding (BPE) as a finite-state transducer, plus a streaming UTF-8 decoder.

A left-to-right encoder does not know where the current token starts. Any offset whose remaining
bytes are a prefix of some token is a candidate, and the bytes before that offset have a unique
encoding. The deterministic transducer tracks all candidates at once and emits a token as soon as
they all agree on it. Its state is the buffer of bytes not yet emitted, whose maximum size depends
on the vocabulary, not on the text (Berglund and van der Merwe, "Formalizing BPE Tokenization").

There are too many states to precompute, so each is compiled lazily from the merges on first use.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping

Tokens = tuple[int, ...]

MAX_ARCS = 400_000

# Maps each UTF-8 lead byte to its continuation byte count and the valid range of the next byte.
_UTF8_LEADS = {
    **dict.fromkeys(range(0xC2, 0xE0), (1, 0x80, 0xBF)),
    **dict.fromkeys(range(0xE1, 0xF0), (2, 0x80, 0xBF)),
    **dict.fromkeys(range(0xF1, 0xF4), (3, 0x80, 0xBF)),
    0xE0: (2, 0xA0, 0xBF),
    0xED: (2, 0x80, 0x9F),
    0xF0: (3, 0x90, 0xBF),
    0xF4: (3, 0x80, 0x8F),
}
_UTF8_ACCEPT_STATE = (0, 0, 0)


class MergeTransducer:
    """Encodes bytes using ranked BPE merges. The state cache is cleared at ``max_arcs`` arcs."""

    def __init__(self, ranks: Mapping[bytes, int], max_arcs: int = MAX_ARCS):
        self._ranks, self._max_arcs = ranks, max_arcs
        self._lengths = {rank: len(token) for token, rank in ranks.items()}
        self._beginnings = {token[:end] for token in ranks for end in range(len(token))}
        # State ids are multiples of 256, so state + byte is a unique arc key.
        self._states: dict[bytes, int] = {}
        self._pending: list[bytes] = []
        self._at_end: list[Tokens] = []
        self._arcs: dict[int, tuple[int, Tokens]] = {}
        self._state_of(b"")

    @property
    def lookahead(self) -> int:
        """The maximum number of bytes buffered by any cached state."""
        return max(map(len, self._pending))

    def encode(self, piece: bytes, tokens: list[int]) -> None:
        """Append the encoding of ``piece`` to ``tokens``; a piece in the vocabulary is one token."""
        token_id = self._ranks.get(piece)
        if token_id is not None:
            tokens.append(token_id)
            return
        state, get_cached_arc = 0, self._arcs.get
        for byte in piece:
            state, emitted = get_cached_arc(state + byte) or self._compile_arc(
                state, byte
            )
            if emitted:
                tokens += emitted
        tokens += self._at_end[state >> 8]

    def _compile_arc(self, state: int, byte: int) -> tuple[int, Tokens]:
        pending = self._pending[state >> 8]
        if len(self._arcs) >= self._max_arcs:
            for cache in (self._states, self._pending, self._at_end, self._arcs):
                cache.clear()
            self._state_of(b"")
            state = self._state_of(pending)
        buffer = pending + bytes([byte])
        emitted = self._agreed_tokens(buffer)
        remaining = buffer[sum(map(self._lengths.get, emitted)) :]
        arc = self._arcs[state + byte] = self._state_of(remaining), emitted
        return arc

    def _agreed_tokens(self, buffer: bytes) -> Tokens:
        """Return the leading tokens of ``buffer`` that no further input can change."""
        common_prefix = None
        for offset in range(len(buffer) + 1):
            if buffer[offset:] in self._beginnings:
                candidate = self._merged(buffer[:offset])
                common_prefix = candidate if common_prefix is None else common_prefix
                while common_prefix != candidate[: len(common_prefix)]:
                    common_prefix = common_prefix[:-1]
                if not common_prefix:
                    break
        return common_prefix

    def _state_of(self, pending: bytes) -> int:
        state = self._states.get(pending)
        if state is None:
            self._at_end.append(self._merged(pending))
            state = self._states[pending] = len(self._pending) << 8
            self._pending.append(pending)
        return state

    def _merged(self, data: bytes) -> Tokens:
        """Repeatedly merge the leftmost lowest-ranked pair until no pair is in the vocabulary."""
        if (state := self._states.get(data)) is not None:
            return self._at_end[state >> 8]
        get_rank = self._ranks.get
        parts = [data[i : i + 1] for i in range(len(data))]
        pair_ranks = [get_rank(data[i : i + 2], math.inf) for i in range(len(data) - 1)]
        while pair_ranks and (min_rank := min(pair_ranks)) < math.inf:
            i = pair_ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del pair_ranks[i]
            if i > 0:
                pair_ranks[i - 1] = get_rank(parts[i - 1] + parts[i], math.inf)
            if i < len(pair_ranks):
                pair_ranks[i] = get_rank(parts[i] + parts[i + 1], math.inf)
        return tuple(map(get_rank, parts))


def decode_utf8_stream(chunks: Iterable[bytes]) -> Iterator[str]:
    """Yield the characters completed by each chunk, then flush any remaining bytes.

    A token may end mid-character, in which case the partial bytes are buffered until the next
    chunk. Invalid UTF-8 is replaced with U+FFFD.
    """
    pending = b""
    for chunk in chunks:
        data = pending + chunk
        complete_len = len(data) - _count_incomplete_bytes(data)
        pending = data[complete_len:]
        yield data[:complete_len].decode(errors="replace")
    if pending:
        yield pending.decode(errors="replace")


def _count_incomplete_bytes(data: bytes) -> int:
    """Count incomplete trailing bytes. UTF-8 is self-synchronising, so only the last three matter."""
    (bytes_needed, low, high), bytes_seen = _UTF8_ACCEPT_STATE, 0
    for byte in data[-3:]:
        if bytes_needed and low <= byte <= high:
            bytes_needed = bytes_needed - 1
            low = 0x80
            high = 0xBF
            bytes_seen = bytes_seen + 1
        else:
            (bytes_needed, low, high), bytes_seen = (
                _UTF8_LEADS.get(byte, _UTF8_ACCEPT_STATE),
                1,
            )
    return bytes_seen if bytes_needed else 0
