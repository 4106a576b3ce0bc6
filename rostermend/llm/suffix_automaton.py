"""Word-level suffix automaton over a set of passages (Blumer et al., 1985).

It recognizes every substring of the passages and records the corpus position at which its first
occurrence ends.
"""

import io
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import zstandard

# (doc, tie, start, text): the document key, the offset of the first word, and the text.
Passage = tuple[int, int, int, bytes]

_PASSAGE_SEPARATOR = b""


def build_automaton(passages: Iterable[Passage]) -> bytes:
    """Build an automaton from non-overlapping passages and serialize it for ``SuffixAutomaton``."""
    passages = sorted(passages)
    doc_keys = sorted({passage[:2] for passage in passages})
    symbols = {_PASSAGE_SEPARATOR: 0}
    edges: list[dict[int, int]] = [{}]
    links, lengths, first_ends = [-1], [0], [-1]

    last = 0
    for doc, tie, start, text in passages:
        words = [*text.split(), _PASSAGE_SEPARATOR]
        for position, word in enumerate(
            words, _document_offset(doc_keys, doc, tie) + start
        ):
            symbol = symbols.setdefault(word, len(symbols))
            state, last = last, len(edges)
            edges.append({})
            links.append(0)
            lengths.append(lengths[state] + 1)
            first_ends.append(position)
            while (
                state >= 0 and (target := edges[state].setdefault(symbol, last)) == last
            ):
                state = links[state]
            if state < 0:
                continue
            if lengths[target] == lengths[state] + 1:
                links[last] = target
                continue
            clone = len(edges)
            edges.append(edges[target].copy())
            links.append(links[target])
            lengths.append(lengths[state] + 1)
            first_ends.append(first_ends[target])
            links[target] = links[last] = clone
            while state >= 0 and edges[state][symbol] == target:
                edges[state][symbol] = clone
                state = links[state]

    degrees = np.fromiter(map(len, edges), np.int32)
    targets = np.fromiter(chain.from_iterable(map(dict.values, edges)), np.int32)
    # Most states directly follow the previous one, so delta encoding compresses very well.
    np.savez(
        buffer := io.BytesIO(),
        words=np.frombuffer(b" ".join(symbols), np.uint8),
        documents=np.array(doc_keys, np.int64),
        links=np.array(links, np.int32),
        lengths=np.diff(lengths, prepend=0).astype(np.int32),
        first_ends=np.diff(first_ends, prepend=0),
        degrees=degrees,
        symbols=np.fromiter(chain.from_iterable(edges), np.int32),
        leaps=targets - np.arange(len(edges), dtype=np.int32).repeat(degrees),
    )
    return zstandard.compress(buffer.getvalue())


class SuffixAutomaton:
    """A deserialized suffix automaton for matching passages."""

    def __init__(self, serialized: bytes):
        arrays = np.load(io.BytesIO(zstandard.decompress(serialized)))
        degrees = arrays["degrees"]
        words = arrays["words"].tobytes().split(b" ")
        # Edges are keyed by the word's offset plus the source state.
        self._offsets = {
            word: symbol * len(degrees) for symbol, word in enumerate(words)
        }
        sources = np.arange(len(degrees)).repeat(degrees)
        keys = arrays["symbols"] * np.int64(len(degrees)) + sources
        self._edges = dict(
            zip(keys.tolist(), (sources + arrays["leaps"]).tolist(), strict=True)
        )
        self._documents = list(map(tuple, arrays["documents"].tolist()))
        self._links = arrays["links"].tolist()
        self._lengths = arrays["lengths"].cumsum().tolist()
        self._first_ends = arrays["first_ends"].cumsum().tolist()

    def matching_statistics(self, passage: Passage) -> Iterator[int]:
        """Yield the length of the longest match ending at each word that also ends earlier."""
        doc, tie, start, text = passage
        edges = self._edges
        links = self._links
        first_ends = self._first_ends
        unknown_offset = -len(links)
        state = length = 0
        for position, word in enumerate(
            text.split(), _document_offset(self._documents, doc, tie) + start
        ):
            offset = self._offsets.get(word, unknown_offset)
            while (target := edges.get(offset + state)) is None or first_ends[
                target
            ] >= position:
                if state == 0:
                    break
                state = links[state]
                length = self._lengths[state]
            else:
                state, length = target, length + 1
            yield length


def _document_offset(doc_keys: list[tuple[int, int]], doc: int, tie: int) -> int:
    """Return a base position for a document that preserves its order relative to ``doc_keys``."""
    return (
        bisect_left(doc_keys, (doc, tie)) + bisect_right(doc_keys, (doc, tie))
    ) << 32
