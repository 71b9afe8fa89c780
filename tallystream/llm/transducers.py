"""State machines for byte-level BPE: encoding bytes to tokens and decoding bytes to text."""

from collections.abc import Mapping
from os.path import commonprefix

_MAX_TRANSITIONS = 400_000
_NO_MERGE = 2**32


class MergeTransducer:
    """Streaming encoder that reads bytes left to right and emits the same tokens as rank-based BPE merging.

    Merges never cross a final token boundary, so the bytes before a boundary tokenize the same way
    on their own. A nondeterministic transducer therefore only needs to guess where the current token
    starts. This class is its subset construction: a state is the pending bytes, which represent all
    remaining candidate boundaries, and a transition emits the token prefix common to all candidates.
    Lookahead is bounded by the vocabulary, regardless of input length.

    The full transducer is far too large to precompute. Transitions are built lazily and cached, and
    the cache is cleared when it reaches `max_transitions`.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], max_transitions: int = _MAX_TRANSITIONS
    ):
        self._ranks = ranks
        self._lengths = {rank: len(token) for token, rank in ranks.items()}
        self._token_prefixes = {
            token[:end] for token in ranks for end in range(1, len(token) + 1)
        }
        self._max_transitions = max_transitions
        self._forget()

    def encode(self, piece: bytes) -> list[int]:
        """Return the token ids for one piece of text. A piece already in the vocabulary maps directly to its id."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        ids, state = [], b""
        for byte in piece:
            state, emitted = self.step(state, byte)
            ids += emitted
        ids += self.finish(state)
        return ids

    def step(self, state: bytes, byte: int) -> tuple[bytes, tuple[int, ...]]:
        """Return the next state and any token ids that are now final. The initial state is empty."""
        return self._transitions[byte].get(state) or self._add_transition(state, byte)

    def finish(self, state: bytes) -> tuple[int, ...]:
        """Return the token ids that `state` emits at the end of the input."""
        if state not in self._final_outputs:
            self._final_outputs[state] = tuple(
                self._ranks[token] for token in self._merge(state)
            )
        return self._final_outputs[state]

    def _add_transition(self, state: bytes, byte: int) -> tuple[bytes, tuple[int, ...]]:
        if self._size >= self._max_transitions:
            self._forget()
        pending = state + bytes([byte])
        candidate_prefixes = [
            pending[:start]
            for start in range(len(pending))
            if pending[start:] in self._token_prefixes
        ]
        common_ids = commonprefix(
            [self.finish(prefix) for prefix in candidate_prefixes]
        )
        transition = (
            pending[sum(self._lengths[token_id] for token_id in common_ids) :],
            common_ids,
        )
        self._transitions[byte][state] = transition
        self._size += 1
        return transition

    def _merge(self, data: bytes) -> list[bytes]:
        tokens = [data[i : i + 1] for i in range(len(data))]
        while len(tokens) > 1:
            ranks = [
                self._ranks.get(left + right, _NO_MERGE)
                for left, right in zip(tokens, tokens[1:])
            ]
            if (min_rank := min(ranks)) == _NO_MERGE:
                break
            i = ranks.index(min_rank)
            tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
        return tokens

    def _forget(self) -> None:
        self._transitions: list[dict] = [{} for _ in range(256)]
        self._final_outputs: dict[bytes, tuple[int, ...]] = {}
        self._size = 0


# Well-formed UTF-8 sequences per the Unicode standard, as (lead byte range, continuation byte ranges).
_CONTINUATION_BYTES = range(0x80, 0xC0)
_UTF8_SEQUENCES = (
    (range(0xC2, 0xE0), (_CONTINUATION_BYTES,)),
    (range(0xE0, 0xE1), (range(0xA0, 0xC0), _CONTINUATION_BYTES)),
    (range(0xE1, 0xED), (_CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (range(0xED, 0xEE), (range(0x80, 0xA0), _CONTINUATION_BYTES)),
    (range(0xEE, 0xF0), (_CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (range(0xF0, 0xF1), (range(0x90, 0xC0), _CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (
        range(0xF1, 0xF4),
        (_CONTINUATION_BYTES, _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    ),
    (range(0xF4, 0xF5), (range(0x80, 0x90), _CONTINUATION_BYTES, _CONTINUATION_BYTES)),
)
_CONTINUATIONS_BY_LEAD_BYTE = {
    lead: continuations
    for lead_range, continuations in _UTF8_SEQUENCES
    for lead in lead_range
}


class Utf8StreamDecoder:
    """Incremental UTF-8 decoder that handles tokens ending in the middle of a character.

    The output does not depend on how the input is chunked. Invalid bytes are replaced with U+FFFD.
    """

    def __init__(self):
        self._held = b""

    def feed(self, data: bytes) -> str:
        """Return the characters that `data` completes, buffering any incomplete trailing sequence."""
        data = self._held + data
        expected, char_start = (), len(data)
        # UTF-8 is self-synchronising, so the last three bytes determine the decoder state.
        for i in range(max(len(data) - 3, 0), len(data)):
            if expected and data[i] in expected[0]:
                expected = expected[1:]
            else:
                expected = _CONTINUATIONS_BY_LEAD_BYTE.get(data[i], ())
                char_start = i
        decodable_end = char_start if expected else len(data)
        self._held = data[decodable_end:]
        return data[:decodable_end].decode("utf-8", "replace")

    def finish(self) -> str:
        """Flush the buffer and reset the decoder for the next text."""
        pending, self._held = self._held, b""
        return "�" if pending else ""
