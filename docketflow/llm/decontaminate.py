"""Finds benchmark items inside training documents by MinHash containment search.

A short item is a tiny part of a long document, so whole sketches of both hardly ever agree.
Here only items are sketched, by the smallest hashes of their shingle sets, and the sketch is
searched in the full shingle sets of the documents: a document that contains most of the item
contains each sketched hash with that probability, whatever its own length. Items are
partitioned by size, and each partition has the sketch length that it needs: up to 128
shingles a missed match is impossible, above that its probability is below 10^-17.
Candidates are confirmed by the exact share of the item's shingles.
Everything runs in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketflow.sources.storage import broadcast_if_few, written

BLANKS = r"[\x20\x09-\x0D]+"
# The most hashes that a sketch needs at a containment of 0.8: 0.2^26 is below 10^-18.
MAX_SKETCH = 26
# Small tables of ids and hashes are sent to every executor up to this many rows.
BROADCAST_ROWS = 1_000_000


def with_words(rows: DataFrame, name: str) -> DataFrame:
    """Replaces a text column by its lower-case words; NULL has none."""
    return rows.withColumn(name, F.array_remove(F.split(F.lower(F.coalesce(name, F.lit(""))), BLANKS), ""))


def shingle_hashes(words: Column, width: int) -> Column:
    """Hashes of all runs of ``width`` words; fewer words are one shingle, their whole sequence, and no words none."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - width, F.lit(0)))
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(width)]))
    return F.when(F.size(words) > 0, hashes).otherwise(F.array().cast("array<long>"))


def contained_items(docs: DataFrame, items: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Items that documents contain: (doc_id, item_id, n_shingles, n_found, containment), one row a pair.

    Takes doc_id and text of ``docs``, item_id and text of ``items``, and ignores other columns. A document contains an item
    if it holds at least ``percent`` % of the item's distinct shingles. An item with fewer words
    than a shingle is one shingle of its own length, and found wherever a document has these words in a row. NULL and empty texts match
    nothing, and rows with a NULL id are not reported. Rows that share an id count as one: the best match is reported.
    """
    sets = with_words(items.where("item_id IS NOT NULL").select("item_id", "text"), "text")
    sets = sets.select(
        "item_id", F.array_sort(F.array_distinct(shingle_hashes(F.col("text"), width))).alias("item"),
        F.least(F.size("text"), F.lit(width)).alias("width"),
    )
    sets = written(sets.where("size(item) > 0"), "items")
    widths = {width} | {x.width for x in sets.select("width").distinct().collect()}  # 1 to ``width``

    def held_hashes(words: Column) -> Column:
        hashes = [shingle_hashes(words, w) for w in sorted(widths)]
        return F.concat(*hashes) if len(hashes) > 1 else hashes[0]

    # Partitions by size: up to 8, 16, 32 ... shingles.
    bound = F.pow(2.0, F.greatest(F.ceil(F.log2(F.size("item"))), F.lit(3)))
    length = F.least(F.floor(bound * (100 - percent) / 100) + 1, F.lit(MAX_SKETCH)).cast("int")
    sketch = written(sets.select("item_id", F.explode(F.slice("item", F.lit(1), length)).alias("hash")), "item-sketches")

    texts = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    held = with_words(texts, "text").select("doc_id", F.explode(held_hashes(F.col("text"))).alias("hash"))
    candidates = written(held.join(broadcast_if_few(sketch, BROADCAST_ROWS), "hash").select("doc_id", "item_id").distinct(), "candidates")

    chosen = with_words(texts.join(broadcast_if_few(candidates, BROADCAST_ROWS), "doc_id"), "text")
    chosen = chosen.select("doc_id", "item_id", held_hashes(F.col("text")).alias("found")).join(sets, "item_id")
    counted = chosen.select("doc_id", "item_id", F.size("item").alias("n_shingles"), F.size(F.array_intersect("item", "found")).alias("n_found"))
    best = counted.where(F.col("n_found") * 100 >= F.col("n_shingles") * percent).groupBy("doc_id", "item_id").agg(
        F.max(F.struct(F.col("n_found") / F.col("n_shingles"), "n_shingles", "n_found")).alias("x")
    )
    return best.select("doc_id", "item_id", "x.n_shingles", "x.n_found", F.col("x.col1").alias("containment"))


def without_items(docs: DataFrame, items: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that contain none of the items, all columns kept.

    Rows without an id are searched under a key made from their text. Very short items, such as the single word "yes",
    stand in many clean texts: leave them out of ``items`` if that is not wanted.
    """
    key = F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("text "), F.sha2("text", 256)))
    found = contained_items(docs.select(key.alias("doc_id"), "text"), items, width, percent).select(F.col("doc_id").alias("__id"))
    found = broadcast_if_few(written(found.distinct(), "contaminated"), BROADCAST_ROWS)
    return docs.join(found, key == F.col("__id"), "left_anti")
