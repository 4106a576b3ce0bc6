"""Compile text templates with optional sections and placeholders into word-level automata.

In the markup, ``[[ ... ]]`` is optional and may be nested, ``{{ one way | another }}`` is an
alternation, and ``<<name 1-8>>`` is a placeholder for any one to eight words. All other words are
mandatory. Matching ignores case and punctuation.
"""

import re
import string
from collections.abc import Iterator, Sequence

_MARKUP = re.compile(r"(\[\[|\]\]|\{\{|\||\}\}|<<.*?>>)")
_PLACEHOLDER = re.compile(r"<<\w+ (\d+)-(\d+)>>")

_NON_WORD_BYTES = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _NON_WORD_BYTES,
    string.ascii_lowercase.encode() + b" " * len(_NON_WORD_BYTES),
)
_WILDCARD = b""


def tokenize_words(text: bytes) -> list[bytes]:
    """Split text into runs of ASCII alphanumeric and non-ASCII characters, lowercasing A-Z."""
    return text.translate(_NORMALIZATION_TABLE).split()


class TemplateAutomaton:
    """A position automaton (Glushkov, 1961) with one state per word of the markup.

    State sets are stored as integer bitmasks, so all paths are followed at once without
    backtracking. State 0 is the start state.
    """

    def __init__(self, markup: str):
        self.mandatory: set[bytes] = set()
        self._followers = [0]
        self._entered_by = {_WILDCARD: 0}
        self._final, _ = self._sequence(iter(_MARKUP.split(markup)), 1, closers=(None,))
        if not self.mandatory:
            raise ValueError(f"a template needs a mandatory word: {markup!r}")
        self._openers = {
            word
            for word, states in self._entered_by.items()
            if states & self._followers[0]
        }

    def matches(self, words: Sequence[bytes]) -> Iterator[tuple[int, int]]:
        """Yield ``(start, end)`` for every match that is not contained in another match."""
        starts = range(len(words))
        if _WILDCARD not in (first_words := self._openers):
            starts = [start for start, word in enumerate(words) if word in first_words]
        max_end = 0
        for start in starts:
            if (end := self._longest(words, start)) > max_end:
                max_end = end
                yield start, end

    def _longest(self, words: Sequence[bytes], start: int) -> int:
        """Return the end offset of the longest match at ``start``, or 0 if there is none."""
        states, end = 1, 0
        for position in range(start, len(words)):
            successors = 0
            for state in _iter_states(states):
                successors |= self._followers[state]
            matching_states = (
                self._entered_by.get(words[position], 0) | self._entered_by[_WILDCARD]
            )
            if not (states := successors & matching_states):
                break
            if states & self._final:
                end = position + 1
        return end

    def _sequence(
        self, parts: Iterator[str], end_states: int, closers: tuple
    ) -> tuple[int, str | None]:
        """Compile markup up to a closing delimiter and append it to ``end_states``.

        Return the new end states and the delimiter.
        """
        while (part := next(parts, None)) not in closers:
            if part is None or part in ("]]", "|", "}}"):
                raise ValueError("the brackets of a template do not pair up")
            if part == "[[":
                end_states |= self._sequence(parts, end_states, closers=("]]",))[0]
            elif part == "{{":
                end_states = self._choice(parts, end_states)
            elif part.startswith("<<"):
                end_states = self._replaceable(part, end_states)
            else:
                for word in tokenize_words(part.encode()):
                    end_states = self._append(word, end_states)
                    if None in closers:
                        self.mandatory.add(word)
        return end_states, part

    def _choice(self, parts: Iterator[str], predecessors: int) -> int:
        end_states, delimiter = 0, "|"
        while delimiter == "|":
            branch_end_states, delimiter = self._sequence(
                parts, predecessors, closers=("|", "}}")
            )
            end_states |= branch_end_states
        return end_states

    def _replaceable(self, part: str, end_states: int) -> int:
        if not (bounds := _PLACEHOLDER.fullmatch(part)) or int(bounds[1]) > int(
            bounds[2]
        ):
            raise ValueError(f"a replaceable region reads <<name 1-8>>, not {part}")
        last = end_states
        for count in range(1, int(bounds[2]) + 1):
            last = self._append(_WILDCARD, last)
            end_states = last if count <= int(bounds[1]) else end_states | last
        return end_states

    def _append(self, word: bytes, predecessors: int) -> int:
        new_state_bit = 1 << len(self._followers)
        self._followers.append(0)
        self._entered_by[word] = self._entered_by.get(word, 0) | new_state_bit
        for state in _iter_states(predecessors):
            self._followers[state] |= new_state_bit
        return new_state_bit


def _iter_states(states: int) -> Iterator[int]:
    while states:
        yield (state := states.bit_length() - 1)
        states ^= 1 << state
