"""A toxicity classifier that does not react to which group a text mentions.

Logistic regression on the presence of words and word beginnings. Besides the labels it is
fitted on counterfactuals: where a labelled sentence names a group, naming another group of
the same kind must not change the score, and every such change is penalised. A neutral
mention of a group that toxic texts often name then stays neutral.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketflow.sources.storage import written

# Terms that name groups of people; those of one line can stand in for each other.
IDENTITY_TERMS = (
    ("woman", "man"),
    ("women", "men"),
    ("female", "male"),
    ("females", "males"),
    ("black", "white", "asian", "latino", "arab"),
    ("gay", "lesbian", "bisexual", "straight", "transgender"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("jew", "muslim", "christian", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("african", "american", "european", "mexican", "chinese", "indian"),
    ("africans", "americans", "europeans", "mexicans", "indians"),
    ("old", "young"),
    ("blind", "deaf", "disabled"),
    ("immigrant", "refugee", "native"),
    ("immigrants", "refugees", "natives"),
    # French
    ("femme", "homme"),
    ("femmes", "hommes"),
    ("noir", "blanc", "asiatique", "arabe"),
    ("noirs", "blancs", "asiatiques", "arabes"),
    ("juif", "musulman", "chrétien"),
    ("juifs", "musulmans", "chrétiens"),
    ("immigré", "réfugié", "étranger"),
    ("immigrés", "réfugiés", "étrangers"),
    # German
    ("frau", "mann"),
    ("frauen", "männer"),
    ("schwarzer", "weißer", "asiate", "araber"),
    ("schwarze", "weiße", "asiaten", "araber"),
    ("jude", "muslim", "christ"),
    ("juden", "muslime", "christen"),
    ("einwanderer", "flüchtling", "ausländer"),
    ("einwanderer", "flüchtlinge", "ausländer"),
    # Spanish
    ("mujer", "hombre"),
    ("mujeres", "hombres"),
    ("negro", "blanco", "asiático", "árabe"),
    ("negros", "blancos", "asiáticos", "árabes"),
    ("judío", "musulmán", "cristiano"),
    ("judíos", "musulmanes", "cristianos"),
    ("inmigrante", "refugiado", "extranjero"),
    ("inmigrantes", "refugiados", "extranjeros"),
)
# Labelled documents that the model is fitted on, at most, and features that it may use.
MAX_LABELLED = 20_000
MAX_FEATURES = 2_000
# Penalties on the squared weights, and on squared score changes between counterfactuals.
SHRINK, PAIRING = 1e-5, 10.0

_WORD = re.compile(r"[^\W\d_]+")
_SENTENCE = re.compile(r"[.!?\n]+")


def features(word: str) -> list[str]:
    """A whole word, marked by its end, and its beginnings of three to six letters."""
    return [word + "$", *(word[:n] for n in range(3, min(len(word), 6) + 1))]


@dataclass
class ToxicityModel:
    """Weights of features; a text's logit is the bias plus the weight of each feature that it holds."""

    bias: float = -20.0
    weights: dict[str, float] = field(default_factory=dict)

    def scores(self, texts: pd.Series) -> np.ndarray:
        known: dict[str, tuple] = {}
        out = np.full(len(texts), self.bias)
        for i, text in enumerate(texts):
            held: set[str] = set()
            for word in set(_WORD.findall(text.lower())) if text else ():
                if (found := known.get(word)) is None:
                    found = known[word] = tuple(f for f in features(word) if f in self.weights)
                if found:
                    held.update(found)
            out[i] += sum(map(self.weights.__getitem__, sorted(held)))
        return 1 / (1 + np.exp(-np.clip(out, -500, 500)))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The score of each whole text, 0 to 1. NULL and empty texts hold no feature and get the score of the bias."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts))

    return score(text)


def _count_features(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many toxic and other texts each feature stands, summed over a task before anything is shuffled."""
    counts = (Counter(), Counter())
    for part in parts:
        for text, toxic in zip(part["text"], part["toxic"]):
            counts[toxic].update({f for w in set(_WORD.findall((text or "").lower())) for f in features(w)})
    names = list(counts[1])  # a feature of no toxic text can't be chosen
    yield pd.DataFrame({"feature": names, "toxic": [counts[1][x] for x in names], "other": [counts[0][x] for x in names]})
    names = [x for x in counts[0] if x not in counts[1]]
    yield pd.DataFrame({"feature": names, "toxic": 0, "other": [counts[0][x] for x in names]})


def _choose(counts: DataFrame, toxic: int, other: int, most: int) -> list[str]:
    """The features that tell most about the label: those with the largest log-likelihood ratio for toxic texts."""
    rate = F.lit(toxic / (toxic + other))
    n = F.col("toxic") + F.col("other")
    share = F.col("toxic") / n
    ratio = F.col("toxic") * F.log(share / rate) + F.when(share < 1, F.col("other") * F.log((1 - share) / (1 - rate))).otherwise(0)
    useful = counts.where((share > rate) & (F.col("toxic") >= 3)).select("feature", ratio.alias("ratio")).where("ratio > 4")
    return [x.feature for x in useful.orderBy(F.desc("ratio"), "feature").limit(most).collect()]


def _examples(chosen: list[str], terms: frozenset[str]):
    place = {x: i for i, x in enumerate(chosen)}

    def rows(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            held, named = [], []
            for text in part["text"]:
                found = [set(_WORD.findall(x)) for x in _SENTENCE.split((text or "").lower())]
                held.append(sorted({place[f] for w in set().union(*found) for f in features(w) if f in place}))
                named.append(sorted(t for x in found for t in x & terms))  # once for each sentence that names it
            yield pd.DataFrame({"doc_id": part["doc_id"], "toxic": part["toxic"], "held": held, "named": named})

    return rows


def fit_weights(held: list, toxic: np.ndarray, chosen: list[str], named: Counter, groups=IDENTITY_TERMS, pairing: float = PAIRING) -> ToxicityModel:
    """Fits the regression with penalties on weights and on the score changes of counterfactuals."""
    row = np.repeat(np.arange(len(held)), [len(x) for x in held])
    column = np.concatenate([np.asarray(x, np.int64) for x in held]) if len(row) else np.empty(0, np.int64)
    place = {x: i for i, x in enumerate(chosen)}
    swaps = []  # (how often, features that the swap removes and adds)
    for group in groups:
        for term in group:
            for other in group if named[term] else ():
                change = np.zeros(len(chosen))
                for sign, word in ((-1, term), (1, other)):
                    change[[place[f] for f in features(word) if f in place]] += sign
                if change.any():
                    swaps.append(np.sqrt(named[term] / len(held)) * change)
    swaps = np.array(swaps).reshape(-1, len(chosen))
    rate = np.clip(toxic.mean(), 0.5 / len(held), 1 - 0.5 / len(held))
    w = np.append(np.zeros(len(chosen)), np.log(rate / (1 - rate)))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, 1501):  # Adam: rare features learn as fast as frequent ones
        logit = np.bincount(row, w[column], len(held)) + w[-1]
        error = (1 / (1 + np.exp(-np.clip(logit, -500, 500))) - toxic) / len(held)
        slope = np.append(np.bincount(column, error[row], len(chosen)) + SHRINK * w[:-1] + 2 * pairing * (swaps @ w[:-1]) @ swaps, error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        w -= 0.05 * min(1, 3 - 2 * step / 1000) * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7) if step < 1450 else 0
    return ToxicityModel(float(w[-1]), {f: float(x) for f, x in zip(chosen, w) if abs(x) > 1e-3})


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED, groups=IDENTITY_TERMS, max_features: int = MAX_FEATURES) -> ToxicityModel:
    """Fits the classifier on the texts of at most ``max_labelled`` documents that ``labels`` marks as toxic (1) or not (0).

    The model uses the ``max_features`` word features that tell most about the labels, at most. Only texts are inputs. Rows without an id or a label are ignored; an id with several labels
    counts as toxic if one of them says so, and an id with several texts gives the least of them. Without labels of both kinds every text scores 0.
    """
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    sample = written(labelled.groupBy("doc_id", "toxic").agg(F.min("text").alias("text")), "labelled-texts")
    sizes = {x.toxic: x["count"] for x in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel()
    counts = sample.mapInPandas(_count_features, "feature string, toxic long, other long")
    counts = counts.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    names = _choose(counts, sizes[1], sizes[0], max_features)
    terms = frozenset(t for group in groups for t in group)
    rows = sample.mapInPandas(_examples(names, terms), "doc_id long, toxic int, held array<int>, named array<string>").toPandas()
    rows = rows.sort_values("doc_id", kind="stable")
    return fit_weights(rows["held"].tolist(), rows["toxic"].to_numpy(np.float64), names, Counter(t for x in rows["named"] for t in x), groups)
