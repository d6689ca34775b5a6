"""Word-piece counts in linear time, without building the pieces.

The vocabulary is a trie of byte strings. Greedy tokenization takes the longest entry at each
position; where the trie ends, a failure link leads to the state that holds the rest of the
text read so far, and says how many pieces that step completes. Both are computed once, so
each byte of a text is looked at once, and only numbers are kept.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from docketflow.llm.words import words

# Distinct words whose lengths a task remembers; the memory starts afresh beyond that.
REMEMBERED = 200_000


# Byte-level vocabularies write each byte as one visible character: bytes that are printable in
# Latin-1 stand for themselves, the others follow, in order, from U+0100 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
VISIBLE = {b: chr(b) for b in _PRINTABLE} | {b: chr(256 + i) for i, b in enumerate(x for x in range(256) if x not in _PRINTABLE)}


class PieceCounter:
    """Counts the pieces of greedy longest-match tokenization over a vocabulary.

    ``first`` holds the entries that may start a word, ``rest`` those that may continue one (for word-piece files, the
    entries behind ``##``); without ``rest``, all entries may stand anywhere.
    """

    def __init__(self, first: Iterable[bytes], rest: Iterable[bytes] | None = None):
        self.edges: dict[int, int] = {}  # state * 256 + byte -> state
        self.size = 1
        ends = self._add(0, first)
        self.inner = 0
        if rest is not None:
            self.inner = self.size
            self.size += 1
            ends |= self._add(self.inner, rest)
        self._link(ends)

    def _add(self, root: int, entries: Iterable[bytes]) -> set[int]:
        ends = set()
        for entry in entries:
            state = root
            for byte in entry:
                key = state * 256 + byte
                if (state := self.edges.get(key)) is None:
                    state = self.edges[key] = self.size
                    self.size += 1
            if entry:
                ends.add(state)
        return ends

    def _link(self, ends: set[int]) -> None:
        """Breadth first, so that the links of all shorter strings are known. A state without a link (-1) is a dead end."""
        children: dict[int, list[tuple[int, int]]] = {}
        for key, state in self.edges.items():
            children.setdefault(key >> 8, []).append((key & 255, state))
        self.link, self.popped = [-1] * self.size, [0] * self.size
        todo = deque({0, self.inner})
        while todo:
            parent = todo.popleft()
            for byte, state in children.get(parent, ()):
                todo.append(state)
                if state in ends:
                    self.link[state], self.popped[state] = self.inner, 1
                    continue
                at, count = self.link[parent], self.popped[parent]
                while at >= 0 and at * 256 + byte not in self.edges:
                    at, count = self.link[at], count + self.popped[at]
                if at >= 0:
                    self.link[state], self.popped[state] = self.edges[at * 256 + byte], count

    def count(self, word: bytes) -> int:
        """The number of pieces of a word, or -1 if the vocabulary can't spell it. An empty word has none."""
        edges, link, popped = self.edges, self.link, self.popped
        state = total = 0
        for byte in word:
            while (after := edges.get(state * 256 + byte)) is None:
                total += popped[state]
                if (state := link[state]) < 0:
                    return -1
            state = after
        while state not in (0, self.inner):
            total += popped[state]
            if (state := link[state]) < 0:
                return -1
        return total


def byte_level_entries(vocabulary: Iterable[str]) -> list[bytes]:
    """The byte strings of a byte-level vocabulary; entries with other characters are left out."""
    byte = {c: b for b, c in VISIBLE.items()}
    return [bytes(byte[c] for c in entry) for entry in vocabulary if all(c in byte for c in entry)]


def token_counts(text: Column, entries: list[bytes], mark: bytes = b" ") -> Column:
    """A struct for each whole text: n_words, n_tokens, n_unknown, longest_word (in pieces).

    Words are split at ASCII blanks, and ``mark`` is put before each, as in vocabularies whose entries carry the blank
    before a word. A word that the vocabulary can't spell is one unknown token. NULL and empty texts count 0 everywhere.
    """
    counters: list[PieceCounter] = []

    @F.pandas_udf("n_words long, n_tokens long, n_unknown long, longest_word long")
    def count(texts: pd.Series) -> pd.DataFrame:
        if not counters:
            counters.append(PieceCounter(entries))
        counter, known, rows = counters[0], {}, []
        for text in texts:
            found = words(text)
            if len(known) > REMEMBERED:
                known.clear()
            for word in set(found).difference(known):
                known[word] = counter.count(mark + word)
            counts = [known[w] for w in found]
            unknown = counts.count(-1)
            rows.append((len(found), sum(counts) + 2 * unknown, unknown, max(counts, default=0) if unknown < len(counts) else min(unknown, 1)))
        return pd.DataFrame(rows, columns=["n_words", "n_tokens", "n_unknown", "longest_word"])

    return count(text)
