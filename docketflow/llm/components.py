"""Connected components of a large edge table, with joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketflow.sources.storage import written


def connected_components(edges: DataFrame) -> DataFrame:
    """Each id on an edge (a, b) with the smallest id of its component: (id, component).

    Alternates two steps until nothing changes: every node hands its larger neighbours to
    its smallest one, then its smaller neighbours. Trees flatten into stars in a few
    passes, and no step ever gathers a node's neighbours in one place: the smallest one is
    an aggregate, joined back to the edges, so a hub with any number of neighbours is fine.
    Loops and repeated edges do no harm; ids that stand on no edge are not returned.
    """
    now = written(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges"
    )
    before = None
    while (state := _state(now)) != before:
        before = state
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        larger = written(larger, "edges")
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(
            F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("m").alias("b")), F.struct("a", F.col("m").alias("b"))))
        )
        now = written(smaller.select("col.*").where("a <> b").distinct(), "edges")
    stars = now.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return stars.union(now.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
