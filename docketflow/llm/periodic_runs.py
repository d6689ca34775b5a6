"""Stretches of a text that repeat a few words over and over.

A run with period q that holds at least four periods covers four neighbouring multiples of q,
whose words are equal. So for each period only its multiples are looked at (a harmonic sum
over all periods), and common-prefix queries in both directions from those that agree give
the whole run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from docketflow.llm.common_prefixes import CommonPrefixes
from docketflow.llm.words import words

LEAST_WORDS, LEAST_PERIODS = 6, 4
# Texts are searched together in parts of about this many bytes; a longer text is a part of its own.
PART_BYTES = 4_000_000

RUN = "struct<start: long, length: long, period: long>"


def _candidates(items: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods: four neighbouring multiples of the period that hold equal items, the first of them."""
    places, periods = [], []
    for period in range(1, longest // LEAST_PERIODS + 1):
        grid = items[::period]
        same = grid[1:] == grid[:-1]
        found = np.flatnonzero(same[2:] & same[1:-1] & same[:-2])
        if len(found):
            places.append(found * period)
            periods.append(np.full(len(found), period))
    return (np.concatenate(places), np.concatenate(periods)) if places else (np.empty(0, np.int64),) * 2


def find_runs(texts: list[np.ndarray]) -> list[np.ndarray]:
    """The runs of each sequence of word numbers, as rows (start, length, period) by start, then period."""
    top = max((int(x.max()) for x in texts if len(x)), default=0) + 1
    joined = [part for i, x in enumerate(texts) for part in (x, [top + i])]  # no run crosses the items between texts
    items = np.concatenate(joined).astype(np.int64) if joined else np.empty(0, np.int64)
    starts = np.cumsum([0, *(len(x) + 1 for x in texts)])
    places, periods = _candidates(items, max(map(len, texts), default=0))
    # Texts may share words, so the four places can lie in different texts.
    owner = np.searchsorted(starts, places, "right") - 1
    inside = places + (LEAST_PERIODS - 1) * periods < starts[owner + 1]
    places, periods, owner = places[inside], periods[inside], owner[inside]
    rows = np.empty((0, 3), np.int64)
    if len(places):
        # Only texts with candidates are sorted.
        busy = np.unique(owner)
        lengths = np.diff(starts)[busy]
        moved = np.cumsum([0, *lengths[:-1]])
        part = np.concatenate([items[starts[i] : starts[i + 1]] for i in busy])
        part = np.unique(part, return_inverse=True)[1]
        at = places - starts[owner] + moved[np.searchsorted(busy, owner)]
        ahead = CommonPrefixes(part)(at, at + periods)
        back = CommonPrefixes(part[::-1])(len(part) - at - periods, len(part) - at)
        found = np.stack([places - back, ahead + back + periods, periods], axis=1)
        found = found[found[:, 1] >= np.maximum(LEAST_WORDS, LEAST_PERIODS * periods)]
        # A stretch also repeats with the multiples of its smallest period.
        found = found[np.lexsort(found.T[[2, 1, 0]])]
        first = np.ones(len(found), bool)
        first[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
        rows = found[first]
        rows = rows[np.lexsort(rows.T[[2, 0]])]
    owner = np.searchsorted(starts, rows[:, 0], "right") - 1
    rows[:, 0] -= starts[owner]
    return np.split(rows, np.searchsorted(owner, np.arange(1, len(texts)))) if texts else []


def collapse(text_words: list[bytes], runs: np.ndarray) -> bytes:
    """The words, joined by single spaces, without those that some run holds after its first period."""
    if not len(runs):
        return b" ".join(text_words)
    depth = np.zeros(len(text_words) + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    return b" ".join(compress(text_words, np.cumsum(depth[:-1]) == 0))


def _parts(texts: Iterable[str | None]) -> Iterator[list[list[bytes]]]:
    part, size = [], 0
    for text in texts:
        part.append(words(text))
        size += len(text or "")
        if size >= PART_BYTES:
            yield part
            part, size = [], 0
    yield part


def periodic_runs(text: Column) -> Column:
    """A struct (runs, collapsed) for each text.

    ``runs`` lists every longest stretch of consecutive words that repeats its smallest period q at least four times and
    has at least six words, as (start, length, period) by start, then period; words are numbered from 0. ``collapsed`` is
    the text with each run cut to its first period, words joined by single spaces. A text that is NULL, empty or blank has
    no runs and collapses to an empty string. Each text is judged alone, so repeated rows get equal results.
    """

    @F.arrow_udf(f"struct<runs: array<{RUN}>, collapsed: string>")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            runs, texts = [], []
            for part in _parts(x.as_py() for x in batch):
                numbers: dict[bytes, int] = {}
                found = find_runs([np.array([numbers.setdefault(w, len(numbers)) for w in x], np.int64) for x in part])
                runs += found
                texts += [collapse(x, rows).decode() for x, rows in zip(part, found)]
            table = np.concatenate([*runs, np.empty((0, 3), np.int64)])
            fields = [pa.array(table[:, k]) for k in range(3)]
            ends = np.cumsum([0, *map(len, runs)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
            yield pa.StructArray.from_arrays([lists, pa.array(texts, pa.string())], ["runs", "collapsed"])

    return search(text)
