"""Removes strings of a given length that an earlier document already has.

Equal strings must meet in one place. So each string is dealt out by its least hash of a few
bytes, which depends on its content alone; neighbouring strings mostly share it and travel
together as one piece of text:

1. All documents send the places of their pieces, by hash. Hashes of a single document end there.
2. The other pieces are cut from the texts. Documents that lie together settle equal pieces among themselves, so
   that each different piece is sent once by each such group.
3. Where the pieces of some hashes meet, their suffixes are sorted, and strings that lie next to each other with a common
   prefix of full length are equal. The smallest document that has a string keeps it.
4. The documents cut out what the others must give up.

Places are sent as packed columns, a row for many of them, and texts are moved once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketflow.llm.suffix_order import sorted_suffixes

# A piece is dealt out by the least hash of this many bytes in it.
ANCHOR = 20
# Bytes of text that a group of documents holds on average, and the documents behind the pieces of a group of hashes. The
# latter is larger, so that a document has several pieces there and is named once.
GROUP_BYTES, HASH_GROUP_BYTES = 4_000_000, 32_000_000
# Bytes of pieces whose suffixes are sorted together: few enough for the processor's cache.
SORTED_TOGETHER = 1_000_000
# Pieces that a task gathers before it sends their places.
SENT_TOGETHER = 1_000_000
# Documents without an id come after all others.
LAST = 2**63 - 1

_rng = np.random.default_rng(12)
_BYTES = _rng.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP, _FOLD = np.array([0x9E3779B97F4A7C15], np.uint64), np.uint64(0xBF58476D1CE4E5B9)

# A piece: its document's row and id, its first byte, how many strings start in it, the group of its hash, and a part of
# the hash that tells it from others in that group.
PIECE = {"row": np.int64, "doc": np.int64, "first": np.int32, "size": np.uint8, "group": np.int32, "key": np.uint32}
LONGEST = 255
# Rows of packed pieces, on their way to the group ``at`` of documents (home) or of hashes.
PACKED = "at long, home boolean, pieces binary, text binary"
Pieces = dict[str, np.ndarray]


def _packed(pieces: Pieces, at: np.ndarray, home: bool, texts: list[bytes] | None = None) -> pa.Table:
    """One row for each group that the pieces go to."""
    order = np.argsort(at, kind="stable")
    starts = np.flatnonzero(np.diff(at[order], prepend=-1))
    ends = np.append(starts, len(at))[1:]
    columns = [pieces[name][order].astype(kind) for name, kind in PIECE.items()]
    compress = zstandard.ZstdCompressor(level=1).compress
    data = [compress(b"".join(x[a:b].tobytes() for x in columns)) for a, b in zip(starts, ends)]
    joined = [None if texts is None else compress(b"".join([texts[i] for i in order[a:b]])) for a, b in zip(starts, ends)]
    return pa.table({"at": pa.array(at[order[starts]], pa.int64()), "home": pa.array([home] * len(data), pa.bool_()),
                     "pieces": pa.array(data, pa.binary()), "text": pa.array(joined, pa.binary())})


def _unpacked(table: pa.Table) -> Pieces:
    sizes = [np.dtype(kind).itemsize for kind in PIECE.values()]
    parts = [[] for _ in PIECE]
    for data in table["pieces"].to_pylist():
        data = zstandard.decompress(data)
        bounds = np.cumsum([0, *sizes]) * (len(data) // sum(sizes))
        for part, a, b in zip(parts, bounds, bounds[1:]):
            part.append(data[a:b])
    return {name: np.frombuffer(b"".join(part), kind) for part, (name, kind) in zip(parts, PIECE.items())}


def _some(pieces: Pieces, which: np.ndarray) -> Pieces:
    return {name: values[which] for name, values in pieces.items()}


def _shared(pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Which pieces have a hash that several documents have, and which are the first of their hash by document."""
    order = np.lexsort((pieces["doc"], pieces["key"]))
    key, doc = pieces["key"][order], pieces["doc"][order]
    starts = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
    sizes = np.diff(starts, append=len(key))
    several, first = np.zeros(len(key), bool), np.zeros(len(key), bool)
    several[order] = np.repeat(doc[starts] != doc[starts + sizes - 1], sizes)
    first[order[starts]] = True
    return several, first


def pieces(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first string and number of strings of each piece: neighbouring strings of the length with the same least hash."""
    if len(text) < length:
        return (np.empty(0, np.uint64),) * 3
    level, width, factor = _BYTES[np.frombuffer(text, np.uint8)], 1, _STEP
    hashes, taken, scale = None, 0, np.uint64(1)
    while width <= ANCHOR:  # the hash of a string follows from those of its halves
        if ANCHOR & width:
            part = level[taken:]
            hashes = part if hashes is None else hashes[: len(part)] * factor + part
            taken += width
        level, width, factor = level[:-width] * factor + level[width:], width * 2, factor * factor
    hashes = hashes[: len(text) - ANCHOR + 1]
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _FOLD
    hashes ^= hashes >> np.uint64(29)
    span, width = length - ANCHOR + 1, 1
    while 2 * width <= span:
        hashes, width = np.minimum(hashes[:-width], hashes[width:]), width * 2
    if width < span:
        hashes = np.minimum(hashes[: len(hashes) - span + width], hashes[span - width :])
    new = np.append(True, hashes[1:] != hashes[:-1])
    starts = np.flatnonzero(new)
    for i in np.flatnonzero(np.diff(starts, append=len(hashes)) > LONGEST):
        new[starts[i] : starts[i + 1] if i + 1 < len(starts) else None : LONGEST] = True
    starts = np.flatnonzero(new)
    return hashes[starts], starts, np.diff(starts, append=len(hashes))


def _send(length: int, groups: int, hash_groups: int):
    """Step 1 in the tasks that read the documents: (row, doc, text) -> packed pieces."""

    def sent(parts: list[tuple]) -> Iterator[pa.RecordBatch]:
        found = dict(zip(("key", "first", "size", "row", "doc"), map(np.concatenate, zip(*parts))))
        several, first = _shared(found)
        found |= {"group": (found["key"] % np.uint64(hash_groups)).astype(np.int64), "key": found["key"] >> np.uint64(32)}
        # What is known to be shared goes home at once; one piece of each hash still tells other tasks of it.
        yield from _packed(home := _some(found, several), home["row"] % groups, True).to_batches()
        yield from _packed(others := _some(found, ~several | first), others["group"], False).to_batches()

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            for row, doc, text in zip(*(batch.column(k).to_pylist() for k in range(3))):
                found = pieces(text, length)
                if len(found[0]):
                    parts.append((*found, np.full(len(found[0]), row), np.full(len(found[0]), doc)))
                    held += len(found[0])
                if held >= SENT_TOGETHER:
                    yield from sent(parts)
                    parts, held = [], 0
        if parts:
            yield from sent(parts)

    return send


def _find_shared(groups: int):
    """The rest of step 1, for the pieces of some hashes."""

    def find(table: pa.Table) -> pa.Table:
        if table["home"][0].as_py():
            return table
        found = _unpacked(table)
        found = _some(found, _shared(found)[0])
        return _packed(found, found["row"] % groups, True)

    return find


def _cut_pieces(length: int, groups: int):
    """Step 2, for a group of documents: settles pieces that an earlier one of them has, and sends the others."""

    def cut(docs: pa.Table, places: pa.Table) -> pa.Table:
        texts = dict(zip(docs["row"].to_pylist(), docs["text"].to_pylist()))
        found = _unpacked(places)
        order = np.lexsort((found["first"], found["row"], found["doc"]))
        again = (found["row"][order[1:]] == found["row"][order[:-1]]) & (found["first"][order[1:]] == found["first"][order[:-1]])
        found = _some(found, order[~np.append(False, again)[: len(order)]])
        seen: dict[bytes, int] = {}
        settled, cuts = np.zeros(len(found["row"]), bool), []
        for i, (row, doc, first, size) in enumerate(zip(*(found[c].tolist() for c in ("row", "doc", "first", "size")))):
            piece = texts[row][first : first + size + length - 1]
            if seen.setdefault(piece, doc) < doc:
                settled[i] = True
            else:
                cuts.append(piece)
        done, rest = _some(found, settled), _some(found, ~settled)
        return pa.concat_tables([_packed(done, done["row"] % groups, True), _packed(rest, rest["group"].astype(np.int64), False, cuts)])

    return cut


def least_owners(texts: list[bytes], docs: np.ndarray, length: int) -> list[np.ndarray]:
    """For each string of the length in each text: the least document (docs[i] for texts[i]) that has it. No text holds a byte 255."""
    joined = np.frombuffer(b"\xff".join([*texts, b""]), np.uint8)
    lengths = np.array([len(x) + 1 for x in texts])
    starts = np.cumsum(lengths) - lengths
    owner = np.repeat(np.arange(len(texts)), lengths)
    whole = np.arange(len(joined)) + length < (starts + lengths)[owner]
    places, common = sorted_suffixes(joined, length)
    group = np.cumsum(common < length)
    kept = whole[places]
    places, group = places[kept], group[kept]
    firsts = np.flatnonzero(np.diff(group, prepend=-1))
    least = np.full(len(joined), LAST)
    if len(places):
        least[places] = np.repeat(np.minimum.reduceat(docs[owner[places]], firsts), np.diff(firsts, append=len(places)))
    return [least[a : a + max(n - length, 0)] for a, n in zip(starts, lengths)]


def _settle(length: int, groups: int):
    """Step 3, for the pieces of some hashes: the stretches of strings that a smaller document has."""

    def settle(table: pa.Table) -> pa.Table:
        if table["home"][0].as_py():
            return table
        found = _unpacked(table)
        text, ends = b"".join(map(zstandard.decompress, table["text"].to_pylist())), np.cumsum(found["size"].astype(np.int64) + length - 1).tolist()
        numbers: dict[bytes, int] = {}
        which = np.array([numbers.setdefault(text[a:b], len(numbers)) for a, b in zip([0, *ends], ends)], np.int64)
        docs, keys = np.full(len(numbers), LAST), np.empty(len(numbers), np.uint32)
        np.minimum.at(docs, which, found["doc"])
        keys[which] = found["key"]
        # Equal strings have equal hashes, so a piece that is alone with its hash shares no string with another one.
        _, number, count = np.unique(keys, return_inverse=True, return_counts=True)
        mixed = np.flatnonzero(count[number] > 1)
        mixed = mixed[np.argsort(keys[mixed], kind="stable")]
        texts, least = list(numbers), {}
        sizes = np.cumsum([len(texts[i]) for i in mixed])
        new = np.flatnonzero(np.diff(keys[mixed].astype(np.int64), prepend=-1))  # pieces of one hash stay together
        bounds = [*new[np.flatnonzero(np.diff(sizes[new] // SORTED_TOGETHER, prepend=-1))].tolist(), len(mixed)]
        for part in (mixed[a:b] for a, b in zip(bounds, bounds[1:])):
            least |= zip(part.tolist(), least_owners([texts[i] for i in part], docs[part], length))
        lowest, highest = docs.copy(), docs.copy()
        for i, owners in least.items():
            lowest[i], highest[i] = owners.min(), owners.max()
        entire = np.flatnonzero(highest[which] < found["doc"])
        owners, starts, ends = [entire], [np.zeros(len(entire), np.int64)], [found["size"][entire]]
        for i in np.flatnonzero((lowest[which] < found["doc"]) & (highest[which] >= found["doc"])):
            taken = np.concatenate([[False], least[which[i]] < found["doc"][i], [False]])
            edges = np.flatnonzero(taken[1:] != taken[:-1])
            owners.append(np.full(len(edges) // 2, i))
            starts.append(edges[::2])
            ends.append(edges[1::2])
        owners, starts, ends = map(np.concatenate, (owners, starts, ends))
        repeated = _some(found, owners)
        repeated |= {"first": repeated["first"] + starts, "size": ends - starts}
        return _packed(repeated, repeated["row"] % groups, True)

    return settle


def _remove(length: int):
    """Step 4, for a group of documents."""

    def remove(docs: pa.Table, places: pa.Table) -> pa.Table:
        found = _unpacked(places)
        order = np.lexsort((found["first"], found["row"]))
        rows, starts = found["row"][order], found["first"][order].astype(np.int64)
        ends = starts + found["size"][order] + length - 1
        spans, kept = [], []
        for row, text in zip(docs["row"].to_pylist(), docs["text"].to_pylist()):
            a, b = np.searchsorted(rows, row), np.searchsorted(rows, row, "right")
            removed, parts, last = [], [], 0
            if a < b:
                reach = np.maximum.accumulate(ends[a:b])
                new = np.append(True, starts[a + 1 : b] > reach[:-1])
                removed = list(zip(starts[a:b][new].tolist(), reach[np.append(new[1:], True)].tolist()))
            for start, end in removed:
                parts.append(text[last:start])
                last = end
            spans.append([{"start": start, "end": end} for start, end in removed])
            kept.append(b"".join([*parts, text[last:]]))
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.table([docs["doc_id"], pa.array(spans, kind), pa.array(kept, pa.binary())], ["doc_id", "removed", "kept"])

    return remove


def without_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Each document (doc_id, text) without the bytes of strings that also start in a document with a smaller id.

    Returns (doc_id, removed, kept) for each row: the removed stretches of the UTF-8 text as array<struct<start, end>>,
    end excluded, and the remaining bytes, which may end inside a character. All strings of ``length`` bytes
    count, overlapping ones too, as they stand in the input. At least ANCHOR bytes are needed as length.

    A NULL text is empty. Rows that share an id are one document and take nothing from each other; rows without an id come
    after all others, and are one document, too. An empty table gives an empty result; other columns are ignored.
    """
    if length < ANCHOR:
        raise ValueError(f"strings must have at least {ANCHOR} bytes")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups, hash_groups = total // GROUP_BYTES + 1, total // HASH_GROUP_BYTES + 1
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    rows = rows.withColumns({"row": F.xxhash64("doc_id", "text"), "doc": F.coalesce("doc_id", F.lit(LAST))})
    texts = rows.withColumn("at", F.pmod("row", F.lit(groups))).groupBy("at")

    places = rows.select("row", "doc", "text").mapInArrow(_send(length, groups, hash_groups), PACKED)
    places = places.groupBy("home", "at").applyInArrow(_find_shared(groups), PACKED)
    found = texts.cogroup(places.groupBy("at")).applyInArrow(_cut_pieces(length, groups), PACKED)
    cuts = found.groupBy("home", "at").applyInArrow(_settle(length, groups), PACKED)
    removed = "doc_id long, removed array<struct<start: long, end: long>>, kept binary"
    return texts.cogroup(cuts.groupBy("at")).applyInArrow(_remove(length), removed)
