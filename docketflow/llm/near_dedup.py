"""Near-duplicate documents by set sketches, confirmed on whole shingle sets.

A sketch holds, for each of several hash functions, the smallest exponentially distributed
hash of the set on an exponential scale, truncated to an integer register. Registers of
similar sets tend to agree. Documents that agree on all registers of some band become
candidates; candidates that are joined by such agreements form a cluster. Inside a cluster,
a likelihood test on all registers of two sketches discards pairs that are clearly below the
threshold, and exact intersections of the full sets decide on the rest.

With 40 bands of 6 registers, a pair at a similarity of 0.8 shares no band with a
probability of 5 in a million.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketflow.llm.components import connected_components
from docketflow.llm.words import shingles
from docketflow.sources.storage import broadcast_if_few, written

BANDS, ROWS = 40, 6
# Registers hold floor(1 - log_BASE(smallest hash)), cut to 0 .. TOP.
BASE, TOP = 1.001, 65535
# Pairs are discarded unseen only if another similarity explains their registers e^12.5 times better (5 sigma).
CERTAIN = 12.5
# Clusters are compared in blocks of about this many documents and shingles.
BLOCK_DOCS, BLOCK_SHINGLES = 1000, 1_000_000
# Up to this many cluster members (two 8-byte ids each) are sent to every executor.
BROADCAST_ROWS = 1_000_000

_rng = np.random.default_rng(20)
_FACTORS = _rng.integers(1, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BAND_STEP = np.uint64(0xD6E8FEB86659FD93)

SKETCH = "n_shingles long, set_hash binary, bands array<long>"


def registers(items: np.ndarray) -> np.ndarray:
    """The registers of a non-empty set of 64-bit hashes. Those of a union are the maxima of its parts'."""
    low = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(items), 4096):  # bounds the memory that a very long text takes
        np.minimum(low, np.multiply.outer(items[at : at + 4096], _FACTORS).min(axis=0), out=low)
    exponential = -np.log1p(-(low.astype(np.float64) + 0.5) / 2.0**64)
    # The shift keeps sets of up to about 10^12 items inside the register's range.
    level = np.floor(1 - np.log(np.maximum(exponential, 1e-300)) / np.log(BASE)) + 5000
    return np.clip(level, 0, TOP).astype(np.uint16)


def _band_keys(found: np.ndarray) -> np.ndarray:
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in found.astype(np.uint64).reshape(BANDS, ROWS).T:
        keys = (keys ^ column) * _BAND_STEP
        keys ^= keys >> np.uint64(32)
    return keys.view(np.int64)


def sketcher(width: int):
    """A column function: text -> (n_shingles, hash of the whole set, key of each band)."""

    @F.pandas_udf(SKETCH)
    def sketch(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            items = shingles(text, width)
            if len(items):
                rows.append((len(items), xxhash.xxh3_128_digest(items.tobytes()), _band_keys(registers(items))))
            else:
                rows.append((0, None, None))
        return pd.DataFrame(rows, columns=["n_shingles", "set_hash", "bands"])

    return sketch


def _scaled(x: np.ndarray) -> np.ndarray:
    return -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)


def maybe_similar(found: np.ndarray, sizes: np.ndarray, other: np.ndarray, other_sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs (row of found, row of other) may reach the similarity, by the joint likelihood of their registers."""
    above = np.empty((len(found), len(other)), np.float64)
    below = np.empty_like(above)
    for i, row in enumerate(found):
        above[i] = (row > other).sum(axis=1)
        below[i] = (row < other).sum(axis=1)
    equal = found.shape[1] - above - below
    u = sizes[:, None] / (sizes[:, None] + other_sizes[None, :])
    v = 1 - u

    def likelihood(similarity: np.ndarray | float) -> np.ndarray:
        p, q = _scaled(u - v * similarity), _scaled(v - u * similarity)
        return sum(n * np.log(np.maximum(x, 1e-12)) for n, x in ((above, p), (below, q), (equal, 1 - p - q)))

    # The similarity of two sets can't exceed the ratio of their sizes.
    most = np.minimum(u / v, v / u)
    at = likelihood(np.minimum(most, percent / 100))
    lower = np.max([likelihood(np.minimum(most, percent / 100 * x)) for x in (0.85, 0.7, 0.5, 0.2)], axis=0)
    return (most >= percent / 100 - 1e-9) & (lower - at < CERTAIN)


def _shared(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Exact sizes of all intersections between the sets of a and of b."""
    values, codes = np.unique(np.concatenate([*a, *b]), return_inverse=True)
    ends = np.cumsum([len(x) for x in (*a, *b)])
    codes = np.split(codes, ends[:-1])
    seen = np.zeros((2, len(values)), np.int32)
    for side, part in enumerate((codes[: len(a)], codes[len(a) :])):
        for x in part:
            seen[side, x] += 1
    place = np.cumsum(both := (seen > 0).all(axis=0)) - 1  # only items on both sides count
    total = np.zeros((len(a), len(b)), np.float32)
    codes = [place[x[both[x]]] for x in codes]
    for start in range(0, int(both.sum()), 4096):
        left, right = (np.zeros((n, 4096), np.float32) for n in (len(a), len(b)))
        for table, part in ((left, codes[: len(a)]), (right, codes[len(a) :])):
            for i, x in enumerate(part):
                lo, hi = np.searchsorted(x, (start, start + 4096))
                table[i, x[lo:hi] - start] = 1
        total += left @ right.T
    return total.astype(np.int64)


def similar_pairs(a: list[np.ndarray], b: list[np.ndarray], percent: int) -> np.ndarray:
    """The matrix of links between two lists of non-empty sets: 100 * intersection >= percent * union."""
    sizes, others = (np.array([len(x) for x in side], np.int64) for side in (a, b))
    links = np.zeros((len(a), len(b)), bool)
    if len(a) * len(b) > 16:  # a sketch costs more than a few direct comparisons
        maybe = maybe_similar(np.array([registers(x) for x in a]), sizes, np.array([registers(x) for x in b]), others, percent)
    else:
        maybe = ~links
    rows, columns = np.flatnonzero(maybe.any(axis=1)), np.flatnonzero(maybe.any(axis=0))
    if len(rows) and len(columns):
        common = _shared([a[i] for i in rows], [b[j] for j in columns])
        union = sizes[rows][:, None] + others[columns][None, :] - common
        links[np.ix_(rows, columns)] = 100 * common >= percent * union
    return links


def _forest(ids: np.ndarray, links: np.ndarray, others: np.ndarray) -> list[tuple[int, int]]:
    """The fewest links that keep what the matrix connects: at most one for each id."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while root.setdefault(x, x) != x:
            root[x] = x = root[root[x]]
        return x

    kept = []
    for i, j in zip(*np.nonzero(links)):
        x, y = find(int(ids[i])), find(int(others[j]))
        if x != y:
            root[max(x, y)] = min(x, y)
            kept.append((int(ids[i]), int(others[j])))
    return kept


def _compare(percent: int):
    def compare(part: pd.DataFrame) -> pd.DataFrame:
        """One pair of blocks of a cluster (or one block with itself)."""
        part = part[part["items"].map(len) > 0]
        first = part["block"] == part["lo"]
        a = part[first]
        b = part[~first] if (part["lo"] != part["hi"]).any() else a
        sets = [[np.asarray(x, np.int64).view(np.uint64) for x in side["items"]] for side in (a, b)]
        found = _forest(a["id"].to_numpy(), similar_pairs(*sets, percent), b["id"].to_numpy()) if len(a) and len(b) else []
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return compare


def _verified(docs: DataFrame, clusters: DataFrame, sizes: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) that hold on the full sets and connect all that such links connect within each cluster."""

    @F.pandas_udf("array<long>")
    def items(texts: pd.Series) -> pd.Series:
        return pd.Series([shingles(x, width).view(np.int64) for x in texts])

    sizes = sizes.select(F.col("doc_id").alias("id"), "n_shingles")
    blocks = clusters.join(sizes, "id").groupBy("component").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_DOCS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks")
    )
    members = broadcast_if_few(written(clusters.join(blocks, "component"), "members"), BROADCAST_ROWS)
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").alias("text"))
    parts = (
        texts.join(members, "id")
        .select("component", "id", items("text").alias("items"), "blocks", F.expr("pmod(xxhash64(id), blocks)").alias("block"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumns({"lo": F.least("block", "other"), "hi": F.greatest("block", "other")})
    )
    return parts.groupBy("component", "lo", "hi").applyInPandas(_compare(percent), "a long, b long")


def duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of near-duplicate documents: (doc_id, n_shingles, component_id, kept), a row for each input row.

    Takes doc_id and text and ignores other columns. Two documents are linked if their sets of
    ``width``-word shingles (A-Z in lower case) have 100 * intersection >= percent * union;
    component_id is the smallest id that links reach, and the document with that id is kept.
    Documents without words, or with NULL text, are linked with nothing. Rows that share an id
    are one document, linked by what any of them holds. A NULL id can't name a group: its row has a NULL
    component_id, is kept, and joins nothing. An empty table gives an empty result.

    Equal sets are merged before any comparison, so thousands of copies cost as much as one.
    Clusters of different texts are cut into blocks of bounded size and compared block by
    block; each task returns a spanning forest, never all pairs.
    """
    sketches = written(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"))
        .withColumn("s", sketcher(width)("text")).select("doc_id", "s.*"),
        "sketches",
    )
    known = sketches.where("doc_id IS NOT NULL AND set_hash IS NOT NULL")
    classes = written(known.groupBy("set_hash").agg(F.min("doc_id").alias("id"), F.count("*").alias("copies")), "classes")
    different = known.join(classes.select("set_hash", F.col("id").alias("doc_id")), ["set_hash", "doc_id"])

    keys = different.select(F.explode("bands").alias("key"), F.col("doc_id").alias("id"), "n_shingles")
    hubs = written(keys.groupBy("key").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub <> last"), "hubs")
    candidates = keys.join(hubs, "key").select(F.col("id").alias("a"), F.col("hub").alias("b"))
    clusters = written(connected_components(candidates), "clusters")
    verified = _verified(docs, clusters, different, width, percent)

    # An id that several rows share may stand in several classes, which it ties together.
    texts = F.xxhash64("set_hash")
    shared = known.groupBy("doc_id").agg(F.min(texts).alias("x"), F.max(texts).alias("y")).where("x <> y").select("doc_id")
    ties = known.join(shared, "doc_id").join(classes, "set_hash").select(F.col("doc_id").alias("a"), F.col("id").alias("b"))
    components = written(connected_components(verified.union(ties)), "components")
    grouped = classes.join(components, "id", "left").where("copies > 1 OR component IS NOT NULL")
    named = written(grouped.select("set_hash", F.coalesce("component", "id").alias("component")), "groups")
    out = sketches.join(named, "set_hash", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
    return out.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def _working_id() -> Column:
    """The id as a long; a row that has words but no id gets one from its text, far above ids in use."""
    from_text = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    return F.coalesce(F.col("doc_id").cast("long"), F.when(F.col("text").rlike(r"[^\x20\x09-\x0D]"), from_text))


def without_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` with one document of each group of near-duplicates, all columns kept.

    Of rows that repeat both an id and its text one stays. Rows without an id are compared like all others, and
    make way for a near-duplicate that has one; without words they are all kept.
    """
    key = _working_id()
    groups = written(duplicate_groups(docs.select(key.alias("doc_id"), "text"), width, percent), "duplicate-groups")
    removed = written(groups.where("NOT kept").select(F.col("doc_id").alias("__id")).distinct(), "removed")
    rows = docs.join(broadcast_if_few(removed, BROADCAST_ROWS), key == F.col("__id"), "left_anti")
    repeated = groups.where("kept AND doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1")
    repeated = written(repeated.select(F.col("doc_id").alias("__id")), "repeated-ids")
    if repeated.isEmpty():
        return rows
    once = rows.join(repeated, key == F.col("__id"), "left_semi").dropDuplicates(["doc_id", "text"])
    return rows.join(repeated, key == F.col("__id"), "left_anti").unionByName(once)
