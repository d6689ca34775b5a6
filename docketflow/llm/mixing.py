"""Mixing sources to target weights by capped water-filling.

Each source gets its share of the total by weight, but no more than a number of epochs over
its own words. What that limit cuts off goes to the other sources by weight, until no source
is above its limit. A source's words are then repeated: whole epochs take every document,
and a last, fractional epoch takes documents in a seeded random order until the target is met.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketflow.sources.storage import written

WORD = r"[^\x20\x09-\x0D]+"
# Places in the random order. Where a fractional epoch ends inside a place, a second order decides between its documents.
PLACES = 4096


def target_sizes(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_epochs: float = 3) -> DataFrame:
    """Adds a target to (source, source_size): a small table, one row for each source.

    Sources take the weights in turn, in code-point order with NULL last. If the sources are
    sorted by the level at which they reach their limit, the level that fits is the highest of
    those found by filling all earlier sources up and sharing the rest among the others.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    table = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(max_epochs))
    by_level = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = by_level.rowsBetween(Window.unboundedPreceding, -1)
    later = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rest = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    table = table.withColumn("level", rest / F.sum("weight").over(later))
    target = F.least("limit", F.col("weight") * F.max("level").over(everything))
    return table.select("source", "source_size", F.greatest(target, F.lit(0.0)).alias("target"))


def _size() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def _place(seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(PLACES)).cast("int")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_epochs: float = 3, seed: int = 11) -> DataFrame:
    """What the mix takes of each document: (doc_id, size, source_size, target, taken), a row for each input row.

    Uses doc_id, text and source and ignores other columns. Sizes count words; a NULL or empty text has
    none. Documents without a source form a source of their own. ``taken`` counts repeats.
    Where a fractional epoch ends, the words still due are shared out among the documents at that place.
    Results depend only on the rows and the seed; equal rows share a place in the random order.
    """
    sized = docs.select("doc_id", "source", _size().alias("size"), _place(seed).alias("place"))
    return _taken(written(sized, "sizes"), weights, max_epochs).select("doc_id", "size", "source_size", "target", "taken")


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_epochs: float = 3, seed: int = 11) -> DataFrame:
    """The mixed documents themselves, with all columns of ``docs``: a row for each repetition.

    Documents are repeated or left out whole. At the place where a fractional epoch ends, they are taken in a
    finer random order as long as each brings the source nearer to its target.
    """
    whole = docs.select(F.struct("*").alias("doc"), "source", _size().alias("size"), _place(seed).alias("place"))
    planned = _taken(whole, weights, max_epochs).where("size > 0")
    at_end = F.coalesce(F.col("place") == F.col("last.place"), F.lit(False))
    once_more = F.coalesce(F.col("place") < F.col("last.place"), F.lit(False))
    most = planned.where(~at_end).select("doc", (F.col("epochs") + once_more.cast("int")).alias("copies"))
    # One in 4,096 documents of each source.
    order = Window.partitionBy("source").orderBy(F.xxhash64(F.lit(seed), F.lit("end"), "doc.doc_id", "doc.text"))
    before = F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ends = planned.where(at_end).withColumn("nearer", before + F.col("size") / 2 <= F.col("last.due"))
    rows = most.union(ends.select("doc", (F.col("epochs") + F.col("nearer").cast("int")).alias("copies")))
    return rows.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("doc.*")


def _taken(sized: DataFrame, weights: tuple[float, ...], max_epochs: float) -> DataFrame:
    """Adds source_size, target, taken, whole epochs and the place where the last one ends to rows with a source, a size and a place."""
    places = written(sized.groupBy("source", "place").agg(F.sum("size").alias("size")), "places")
    targets = target_sizes(places.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_epochs)
    targets = targets.withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(0))
    targets = targets.withColumn("due", F.greatest(F.col("target") - F.col("epochs") * F.col("source_size"), F.lit(0.0)))
    # The fractional epoch takes all places before "last", and a share of the words at it.
    up_to = Window.partitionBy("source").orderBy("place")
    ends = places.where("size > 0").withColumn("end", F.sum("size").over(up_to)).withColumnRenamed("source", "s")
    at_end = targets.join(ends, F.col("source").eqNullSafe(F.col("s")) & (F.col("end") > F.col("due")), "left")
    due = F.col("due") - F.col("end") + F.col("size")
    first = F.min(F.struct("place", (due / F.col("size")).alias("share"), due.alias("due")))
    plan = at_end.groupBy("source", "source_size", "target", "epochs").agg(first.alias("last"))
    plan = written(plan.withColumnRenamed("source", "s"), "mix")
    share = F.when(F.col("last.place").isNull() | (F.col("place") > F.col("last.place")), 0.0).when(F.col("place") < F.col("last.place"), 1.0)
    words = F.floor(F.col("size") * share.otherwise(F.col("last.share")) + 1e-9)
    joined = sized.join(plan, F.col("source").eqNullSafe(F.col("s")))
    return joined.withColumn("taken", (F.col("size") * F.col("epochs") + words).cast("long"))
