"""Quality rules: word and line statistics, hard rules, and an isolation forest over the statistics.

The forest isolates a row by random splits. Rows whose statistics are unusual end up alone
after few splits, so a short mean path marks an anomalous document. Rows with a known
quality fix the path length below which a document is rejected.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketflow.llm.words import words

_SYMBOLS = re.compile(r"[#*$%&|<>]")
_DIGITS = re.compile(r"\d+")
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
TREES, SAMPLE = 200, 256
# Labelled rows that the forest and its threshold are fitted on, at most.
MAX_LABELLED = 20_000
# Share of rows with good labels that the threshold may reject.
MAX_GOOD_REJECTED = 0.002

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
VERDICT = ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, kept boolean, anomaly double"


def repeated_words(found: list[bytes]) -> int:
    """Words that lie in a five-word window found twice or more, its first place included."""
    windows = list(zip(found, found[1:], found[2:], found[3:], found[4:]))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    total = end = 0
    for at, window in enumerate(windows):
        if times[window] > 1:
            total += at + 5 - max(at, end)
            end = at + 5
    return total


def statistics(text: str | None) -> tuple[list[int], list[float]]:
    """The counts of COUNTS, and the ratios that the forest looks at.

    A few typical words are added below each ratio, so that chance in a short text does not look
    unusual; square roots spread the small values, where texts differ most.
    """
    text = text or ""
    found = words(text)
    n, plain = len(found), text.isascii()
    lines = [x for x in text.split("\n") if x.encode().split()]
    chars = sum(map(len, found)) if plain else sum(len(x.decode()) for x in found)
    counts = [n, chars, len(_SYMBOLS.findall(text)), len(lines) - len(set(lines)), repeated_words(found)]
    ratios = [
        (chars + 5 * 20) / (n + 20),
        counts[2] / (n + 20),
        counts[3] / (len(lines) + 5),
        counts[4] / (n + 20),
        sum(map(bytes.isupper, found)) / (n + 20),
        len(_DIGITS.findall(text)) / (n + 20),
        (text.count("!") + text.count("?")) / (n + 20),
    ]
    return counts, [x**0.5 for x in ratios]


def fails(counts: list[int]) -> bool:
    """The hard rules: too few words, or too many of them in repeated windows."""
    return counts[0] < MIN_WORDS or 100 * counts[4] > MAX_REPEATED_PERCENT * counts[0]


@dataclass
class Forest:
    """Isolation trees as arrays: split feature (-1 in leaves), split value, and path length of each leaf."""

    feature: np.ndarray
    value: np.ndarray
    depth: np.ndarray
    threshold: float = -np.inf

    def path(self, rows: np.ndarray) -> np.ndarray:
        """Mean path length of each row over all trees; children of node i are 2i+1 and 2i+2."""
        total, at_row = np.zeros(len(rows)), np.arange(len(rows))
        for feature, value, depth in zip(self.feature, self.value, self.depth):
            node = np.zeros(len(rows), np.int64)
            while (inner := feature[node] >= 0).any():
                right = rows[at_row, feature[node]] >= value[node]
                node = np.where(inner, 2 * node + 1 + right, node)
            total += depth[node]
        return total / len(self.feature)


def _unresolved(n: int) -> float:
    """Mean further path length of n rows that share a leaf."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


def grow(rows: np.ndarray, columns: np.ndarray, trees: int = TREES, sample: int = SAMPLE, seed: int = 7) -> Forest:
    """Grows isolation trees that split on some columns, each on its own random part of the rows."""
    rng = np.random.default_rng(seed)
    limit = int(np.ceil(np.log2(max(min(sample, len(rows)), 2))))
    size = 2 ** (limit + 1) - 1
    forest = Forest(np.full((trees, size), -1), np.zeros((trees, size)), np.zeros((trees, size)))
    for t in range(trees):
        todo = [(0, 0, rows[rng.choice(len(rows), min(sample, len(rows)), replace=False)])]
        while todo:
            node, depth, part = todo.pop()
            open_features = columns[part[:, columns].max(axis=0) > part[:, columns].min(axis=0)] if len(part) > 1 else []
            if depth == limit or not len(open_features):
                forest.depth[t, node] = depth + _unresolved(len(part))
                continue
            f = rng.choice(open_features)
            value = rng.uniform(part[:, f].min(), part[:, f].max())
            right = part[:, f] >= value
            forest.feature[t, node], forest.value[t, node] = f, value
            todo += [(2 * node + 1, depth + 1, part[~right]), (2 * node + 2, depth + 1, part[right])]
    return forest


def telling(rows: np.ndarray, good: np.ndarray) -> np.ndarray:
    """The fewest statistics on which the rows with bad labels lie outside what good rows show.

    Takes the statistic that sets most bad rows apart (of similar ones, that with the widest gap), then the next one for
    the rest, as long as it adds 5% of them. Others would only add noise: harmless texts may be unusual on
    them. Without rows of both kinds, or any such statistic, all are used.
    """
    columns = np.arange(rows.shape[1])
    if not good.any() or good.all():
        return columns
    low, high = np.quantile(rows[good], [MAX_GOOD_REJECTED / 2, 1 - MAX_GOOD_REJECTED / 2], axis=0)
    bad, chosen = rows[~good], []
    outside, left = (bad < low) | (bad > high), np.ones(len(bad), bool)
    while (gain := outside[left].sum(axis=0)).max(initial=0) >= max(1, 0.05 * len(bad)):
        gap = np.abs(np.median(bad[left], axis=0) - np.median(rows[good], axis=0)) / (high - low + 1e-9)
        chosen.append(int(np.where(gain >= 0.95 * gain.max(), gap, -1).argmax()))
        left &= ~outside[:, chosen[-1]]
    return np.array(chosen) if chosen else columns


def calibrate(forest: Forest, rows: np.ndarray, good: np.ndarray) -> None:
    """Sets the path length below which rows are rejected.

    Of the cuts that reject at most MAX_GOOD_REJECTED of the good rows, takes the one that rejects most
    of the others, and moves it to the middle of the gap below the next row. Without rows of both kinds
    nothing is rejected.
    """
    if not good.any() or good.all():
        return
    paths = forest.path(rows)
    allowed = np.sort(paths[good])[int(MAX_GOOD_REJECTED * good.sum())]
    bad = paths[~good]
    if (bad < allowed).any():
        forest.threshold = (bad[bad < allowed].max() + allowed) / 2


def fit_forest(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Forest:
    """Fits the forest and its threshold on at most ``max_labelled`` documents with a known quality (0 or 1).

    An id with several labels counts as bad if one of them says so, and one with several texts gives the least of them.
    """
    known = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = rows.groupBy("doc_id", "quality").agg(F.min("text").alias("text"))

    @F.pandas_udf("array<double>")
    def ratios(texts: pd.Series) -> pd.Series:
        """Only texts that pass the hard rules have something to say here."""
        return pd.Series([None if fails(counts) else found for counts, found in map(statistics, texts)])

    found = rows.select("doc_id", "quality", ratios("text").alias("r")).toPandas()
    found = found[found["r"].notna()]  # a filter in Spark would run the statistics on all documents, before the join
    if found.empty:
        return Forest(np.full((1, 1), -1), np.zeros((1, 1)), np.zeros((1, 1)))
    found = found.sort_values("doc_id")
    table = np.array(found["r"].tolist(), np.float64)
    good = found["quality"].to_numpy() == 1
    forest = grow(table, telling(table, good))
    calibrate(forest, table, good)
    return forest


def assess(text: Column, forest: Forest) -> Column:
    """A struct for each whole text: the counts, base_failed, anomaly and kept.

    base_failed: under MIN_WORDS words, or over MAX_REPEATED_PERCENT % of the words in repeated
    five-word windows. anomaly is the threshold minus the mean path length: above 0 for
    rejected texts. kept: neither rule rejects. NULL and empty texts have no words and fail.
    """

    @F.pandas_udf(VERDICT)
    def judge(texts: pd.Series) -> pd.DataFrame:
        found = [statistics(x) for x in texts]
        out = pd.DataFrame([x[0] for x in found], columns=COUNTS, dtype="int64")
        out["base_failed"] = [fails(x[0]) for x in found]
        paths = forest.path(np.array([x[1] for x in found], np.float64).reshape(len(found), -1))
        out["anomaly"] = np.where(np.isfinite(forest.threshold), forest.threshold - paths, -paths)
        out["kept"] = ~out["base_failed"] & (paths >= forest.threshold)
        return out

    return judge(text)
