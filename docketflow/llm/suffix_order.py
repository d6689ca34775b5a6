"""Suffixes of a long sequence in sorted order, with the length that neighbours have in common.

Induced sorting: suffixes at local minima are sorted first, by naming the stretches between
minima and sorting the much shorter sequence of names in the same way. One scan in ascending
order then finds all suffixes that are larger than the next one, a scan in descending
order the others: each suffix taken from the queue puts the one before it back in, with the
common prefix it inherits. The queue is taken in order of the first item, so it keeps a
list for each item; lists beyond the memory limit lie on disk until their turn comes.
"""

from __future__ import annotations

import tempfile

import numpy as np

# Names are sorted by doubling, in memory, up to this many; longer sequences of names are sorted like the text itself.
IN_MEMORY = 1 << 24
QUEUE_BYTES = 256_000_000


class SuffixQueue:
    """Suffixes (place, common prefix with the one before) by their first item, first in first out."""

    def __init__(self, memory: int = QUEUE_BYTES):
        self.memory, self.held = memory, 0
        self.lists: dict[int, list[np.ndarray]] = {}
        self.spilled: dict[int, list[tuple[int, int]]] = {}
        self.file = None

    def push(self, item: int, places: np.ndarray, common: np.ndarray) -> None:
        self.lists.setdefault(item, []).append(np.stack([places, common]).astype(np.int32))
        self.held += 8 * len(places)
        if self.held > self.memory:
            self._spill()

    def _spill(self) -> None:
        if self.file is None:
            self.file = tempfile.TemporaryFile()  # has no name, so it ends with the task
        for item, parts in self.lists.items():
            part = np.concatenate(parts, axis=1)
            self.spilled.setdefault(item, []).append((self.file.seek(0, 2), part.shape[1]))
            self.file.write(part.tobytes())
        self.lists, self.held = {}, 0

    def pop(self, item: int) -> tuple[np.ndarray, np.ndarray]:
        """All suffixes that start with the item."""
        parts = []
        for start, count in self.spilled.pop(item, ()):
            self.file.seek(start)
            parts.append(np.frombuffer(self.file.read(8 * count), np.int32).reshape(2, count))
        late = self.lists.pop(item, [])
        self.held -= sum(8 * x.shape[1] for x in late)
        places, common = np.concatenate([np.empty((2, 0), np.int32), *parts, *late], axis=1)
        return places, common


def _common(items: np.ndarray, a: np.ndarray, b: np.ndarray, limit: int) -> np.ndarray:
    """How many items the suffixes at a[i] and b[i] share, up to the limit."""
    same = np.zeros(len(a), np.int32)
    live = np.arange(len(a))
    for k in range(limit):
        if len(live) and max(a.max(), b.max()) + k >= len(items):
            live = live[np.maximum(a[live], b[live]) + k < len(items)]
        live = live[items[a[live] + k] == items[b[live] + k]]
        if not len(live):
            break
        same[live] = k + 1
    return same


def _induce(items: np.ndarray, seeds: np.ndarray, seed_common: np.ndarray, wanted: np.ndarray, up: bool, limit: int,
            memory: int) -> tuple[np.ndarray, np.ndarray]:
    """The wanted suffixes in scan order, each found from the suffix after it, starting from sorted seeds."""
    queue, places_out, common_out = SuffixQueue(memory), [], []
    firsts = items[seeds]
    for item in np.unique(items)[:: 1 if up else -1]:
        places, common = queue.pop(int(item))
        common[:1] = 0
        scanned, shared = [places], [common]
        rest = None  # the common prefix from the last suffix that led to another one in this list
        while len(places):
            before = np.maximum(places - 1, 0)
            found = np.flatnonzero((places > 0) & (items[before] == item) & wanted[before])
            if not len(found):
                break
            ranges = np.minimum.reduceat(common[: found[-1] + 1], np.concatenate([[0], found[:-1] + 1]))
            ranges[0] = 0 if rest is None else min(rest, ranges[0])
            rest = common[found[-1] + 1 :].min(initial=limit)
            places, common = places[found] - 1, np.minimum(ranges + 1, limit)
            scanned.append(places)
            shared.append(common)
        own, own_common = np.concatenate(scanned), np.concatenate(shared)
        places_out.append(own)
        common_out.append(own_common)
        low, high = (np.searchsorted(firsts, item, side) if up else len(firsts) - np.searchsorted(firsts[::-1], item, other)
                     for side, other in (("left", "right"), ("right", "left")))
        more, more_common = seeds[low:high], seed_common[low:high].copy()
        if len(more):
            more_common[0] = _common(items, own[-1:], more[:1], limit)[0] if len(own) else 0
        places, common = np.concatenate([own, more]), np.concatenate([own_common, more_common])
        before = np.maximum(places - 1, 0)
        found = np.flatnonzero((places > 0) & (items[before] != item) & wanted[before])
        targets = items[before[found]]
        order = np.argsort(targets, kind="stable")
        ends = np.flatnonzero(np.diff(targets[order], append=-1)) + 1
        for start, end in zip([0, *ends[:-1]], ends):
            here = found[order[start:end]]
            ranges = np.minimum.reduceat(common[here[0] : here[-1] + 1], np.concatenate([[0], here[:-1] + 1 - here[0]]))
            ranges[0] = 0
            queue.push(int(targets[order[start]]), places[here] - 1, np.minimum(ranges + 1, limit))
    return np.concatenate(places_out), np.concatenate(common_out)


def _backwards(common: np.ndarray) -> np.ndarray:
    """Common prefixes with the suffix before, for the reversed order."""
    return np.append(np.int32(0), common[:0:-1])[: len(common)]


def _by_doubling(names: np.ndarray) -> np.ndarray:
    """The order of all suffixes of a sequence that fits into memory."""
    rank, step = np.unique(names, return_inverse=True)[1].astype(np.int64), 1
    while len(rank) and rank.max() < len(rank) - 1:
        after = np.concatenate([rank[step:] + 1, np.zeros(min(step, len(rank)), np.int64)])
        rank = np.unique(rank * (len(rank) + 1) + after, return_inverse=True)[1]
        step *= 2
    order = np.empty(len(rank), np.int64)
    order[rank] = np.arange(len(rank))
    return order


def sorted_suffixes(items: np.ndarray, limit: int, in_memory: int = IN_MEMORY, memory: int = QUEUE_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """The places of all suffixes in order, and what each has in common with the one before, up to ``limit`` items."""
    if not len(items):
        return np.empty(0, np.int32), np.empty(0, np.int32)
    # The end counts as an item smaller than all others.
    if items.dtype == np.uint8 and (seen := np.bincount(items, minlength=256) > 0).sum() < 255:
        items = np.append(np.cumsum(seen).astype(np.uint8)[items], np.uint8(0))
    else:
        items = np.append(np.unique(items, return_inverse=True)[1] + 1, 0).astype(np.int32)
    changes = np.flatnonzero(items[1:] != items[:-1])
    rises = items[changes + 1] > items[changes]
    smaller = np.append(np.repeat(rises, np.diff(changes, prepend=-1)), True)  # than the next suffix
    minima = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1

    # Stretches between minima, both included. Where one begins another, the longer is the smaller.
    width, data = (1, items.tobytes()) if items.itemsize == 1 else (4, items.astype(">u4").tobytes())
    bounds = [*(minima * width).tolist(), len(data)]
    stretches = [data[a : b + width] for a, b in zip(bounds, bounds[1:])]
    names = {x: i for i, x in enumerate(sorted(set(stretches), key=lambda x: x + b"\xff" * width))}
    small = len(names) == len(stretches) or len(stretches) <= in_memory
    names = np.fromiter(map(names.__getitem__, stretches), np.int64, len(stretches))
    del stretches
    order = _by_doubling(names) if small else sorted_suffixes(names, 1, in_memory, memory)[0]
    seeds = minima[order].astype(np.int32)
    common = np.append(np.int32(0), _common(items, seeds[:-1], seeds[1:], limit))

    larger, larger_common = _induce(items, seeds, common, ~smaller, True, limit, memory)
    down, down_common = _induce(items, larger[::-1], _backwards(larger_common), smaller, False, limit, memory)
    places = np.concatenate([larger, down[::-1]])
    common = np.concatenate([larger_common, _backwards(down_common)])
    merged = np.argsort(items[places], kind="stable")
    places, common = places[merged], common[merged]
    # Where a list of the second scan follows one of the first, their common prefix is not known yet.
    border = np.flatnonzero(np.append(False, (smaller[places[1:]] != smaller[places[:-1]])))
    common[border] = _common(items, places[border - 1], places[border], limit)
    return places, common
