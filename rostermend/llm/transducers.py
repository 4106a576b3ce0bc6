"""Finite-state transducers for byte-level BPE: encode bytes to tokens and decode tokens to text.

Both are determinized lazily: each transition is computed on first use and then cached. The cache is
cleared when it is full, which bounds memory usage without affecting results.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from os.path import commonprefix

Tokens = tuple[int, ...]
# A state maps each symbol seen so far to (output, next state). Its ``_END`` entry holds the output
# to emit if the input ends in that state, and the state's pending bytes.
State = dict

_END = "end"
_REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()

# Valid second bytes for these lead bytes in well-formed UTF-8 (Unicode, table 3-7).
_CONTINUATIONS = range(0x80, 0xC0)
_SECOND_BYTES = {
    0xE0: range(0xA0, 0xC0),
    0xED: range(0x80, 0xA0),
    0xF0: range(0x90, 0xC0),
    0xF4: range(0x80, 0x90),
}


class _LazyTransducer:
    """Base class that caches visited states, keyed by their pending bytes."""

    def __init__(self, empty_output: Tokens | str, most_transitions: int):
        self._start: State = {_END: (empty_output, b"")}
        self._states = {b"": self._start}
        self._most_transitions = most_transitions
        self._n_transitions = 0

    def __del__(self) -> None:
        # Break reference cycles between states, or a worker would retain them long after the job.
        self._forget_transitions()

    def _make_room(self) -> None:
        self._n_transitions += 1
        if self._n_transitions % self._most_transitions == 0:
            self._forget_transitions()

    def _forget_transitions(self) -> None:
        """Reset the cache to the start state. A run in progress can continue from any state."""
        for state in self._states.values():
            end_entry = state[_END]
            state.clear()
            state[_END] = end_entry
        self._states = {b"": self._start}


class BpeTransducer(_LazyTransducer):
    """Streaming BPE encoder that emits each token as soon as no later byte can change it.

    A state represents the bytes that have been read but not yet emitted. No merge crosses a final
    token boundary, so the bytes before a boundary can be encoded independently. The current token
    can only start at an offset where the remaining bytes are a prefix of some token. The common
    prefix of the encodings up to each such offset is therefore final. As a result, lookahead
    depends on the vocabulary rather than on the input length.
    """

    def __init__(self, ranks: Mapping[bytes, int], most_transitions: int = 400_000):
        super().__init__((), most_transitions)
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = ranks
        self._sizes = {rank: len(token) for token, rank in ranks.items()}
        self._unfinished = {token[:end] for token in ranks for end in range(len(token))}

    def encode(self, piece: bytes) -> list[int]:
        """Encode a piece. An exact vocabulary match is one token, even if no merges produce it."""
        if (rank := self._ranks.get(piece)) is not None:
            return [rank]
        tokens, state = [], self._start
        for byte in piece:
            emitted, state = state.get(byte) or self._determinise(state, byte)
            if emitted:
                tokens += emitted
        tokens += state[_END][0]
        return tokens

    def _determinise(self, state: State, byte: int) -> tuple[Tokens, State]:
        self._make_room()
        pending = state[_END][1] + bytes((byte,))
        emitted = ()
        if pending not in self._unfinished:
            starts = [
                i for i in range(1, len(pending) + 1) if pending[i:] in self._unfinished
            ]
            emitted = commonprefix([self._alone(pending[:start]) for start in starts])
        state[byte] = emitted, self._state_of(
            pending[sum(map(self._sizes.get, emitted)) :]
        )
        return state[byte]

    def _state_of(self, pending: bytes) -> State:
        if pending not in self._states:
            self._states[pending] = {_END: (self._alone(pending), pending)}
        return self._states[pending]

    def _alone(self, pending: bytes) -> Tokens:
        """Encode ``pending`` by merging the leftmost lowest-rank pair until no merges remain."""
        if cached_state := self._states.get(pending):
            return cached_state[_END][0]
        parts = [pending[i : i + 1] for i in range(len(pending))]
        get_rank = self._ranks.get
        pair_ranks = [
            get_rank(pending[i : i + 2], math.inf) for i in range(len(pending) - 1)
        ]
        while (min_rank := min(pair_ranks, default=math.inf)) < math.inf:
            i = pair_ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del pair_ranks[i]
            if i > 0:
                pair_ranks[i - 1] = get_rank(parts[i - 1] + parts[i], math.inf)
            if i < len(pair_ranks):
                pair_ranks[i] = get_rank(parts[i] + parts[i + 1], math.inf)
        return tuple(map(get_rank, parts))


class StreamingDecoder(_LazyTransducer):
    """Incremental token decoder that buffers each character until its last byte arrives.

    A state represents the incomplete character. Each maximal ill-formed byte sequence and each
    out-of-vocabulary token is replaced with U+FFFD.
    """

    def __init__(self, ranks: Mapping[bytes, int], most_transitions: int = 200_000):
        super().__init__("", most_transitions)
        self._bytes = {rank: token for token, rank in ranks.items()}

    def stream(self, tokens: Iterable[int]) -> Iterator[str]:
        """Yield the text completed by each token, then U+FFFD if the input ends mid-character."""
        state = self._states[b""]
        for token in tokens:
            text, state = state.get(token) or self._determinise(state, token)
            yield text
        yield from state[_END][0]

    def _determinise(self, state: State, token: int) -> tuple[str, State]:
        self._make_room()
        text, pending = b"", state[_END][1]
        for byte in self._bytes.get(token, _REPLACEMENT):
            emitted, pending = _utf8_step(pending, byte)
            text += emitted
        next_state = self._states.setdefault(
            pending, {_END: (_REPLACEMENT.decode(), pending)}
        )
        state[token] = text.decode(), next_state
        return state[token]


def _utf8_step(pending: bytes, byte: int) -> tuple[bytes, bytes]:
    """Consume one byte and return the well-formed bytes to emit and the bytes still pending."""
    if not pending:
        if byte < 0x80:
            return bytes((byte,)), b""
        return (b"", bytes((byte,))) if 0xC2 <= byte <= 0xF4 else (_REPLACEMENT, b"")
    allowed = (
        _SECOND_BYTES.get(pending[0], _CONTINUATIONS)
        if len(pending) == 1
        else _CONTINUATIONS
    )
    if byte not in allowed:
        emitted, pending = _utf8_step(b"", byte)
        return _REPLACEMENT + emitted, pending
    pending += bytes((byte,))
    length = 2 if pending[0] < 0xE0 else 3 if pending[0] < 0xF0 else 4
    return (pending, b"") if len(pending) == length else (b"", pending)
