"""The corpus jobs: each applies one operator to a whole table of a folder that holds ``{table}.parquet``."""

from __future__ import annotations

import hashlib
import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow.llm import (
    conversation_repair, decontaminate, html_text, mixing, near_dedup, periodic_runs, quality, repeated_strings, token_counts, token_files, toxicity,
    url_filter, warc,
)
from docketflow.session import prepare

URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
TOXIC_FROM = 0.7
END_ID = 2


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """The content of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def token_counts_job(spark: SparkSession, base: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    entries = token_counts.byte_level_entries(json.loads(tokenizer_file())["model"]["vocab"])
    docs = table(spark, base, "documents")
    return docs.select("doc_id", token_counts.token_counts(F.col("text"), entries).alias("c")).select("doc_id", "c.*")


def url_filter_job(spark: SparkSession, base: str) -> DataFrame:
    """Whether to crawl each page's URL: by rule, or by a model that learned from the URLs that rules decide."""
    return url_filter.judge_urls(table(spark, base, "pages"), URL_RULES)


def warc_job(spark: SparkSession, base: str) -> DataFrame:
    """Archives every page and lists the records as read back from the archives."""
    index = warc.write_archives(table(spark, base, "pages"))
    records = warc.read_archives(index, with_payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_files_job(spark: SparkSession, base: str) -> DataFrame:
    """Writes the corpus as token files and lists the documents as read back from them."""
    return token_file_contents(table(spark, base, "documents"))


def token_file_contents(docs: DataFrame) -> DataFrame:
    """Writes token files and describes each document in them: its place, its length and a checksum of its 32-bit ids."""

    def describe(doc_id: int | None, start: int, ids: np.ndarray) -> tuple:
        return doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())

    manifest = token_files.write_token_files(docs, tokenizer_file(), END_ID)
    return token_files.map_documents(manifest, describe, "doc_id long, start long, n_tokens long, ids_crc32 long")


def html_text_job(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, base, "pages").select("page_id", "url", html_text.extract_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def toxicity_job(spark: SparkSession, base: str) -> DataFrame:
    """Scores every document for toxicity. A third of the ids is held out from training, to measure accuracy on."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = table(spark, base, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, table(spark, base, "labels").where(~held_out))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def quality_job(spark: SparkSession, base: str) -> DataFrame:
    """Quality statistics and the verdict on every document."""
    docs = table(spark, base, "documents")
    forest = quality.fit_forest(docs, table(spark, base, "labels"))
    return docs.select("doc_id", quality.assess(F.col("text"), forest).alias("q")).select("doc_id", "q.*")


def mixing_job(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document a mix takes in which sources weigh 1, 2, 3 in turn, at up to three epochs."""
    return mixing.mix_sources(table(spark, base, "documents"))


def near_dedup_job(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are at least 80% alike."""
    return near_dedup.duplicate_groups(table(spark, base, "documents"), width=4)


def decontamination_job(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark items that training documents contain."""
    return decontaminate.contained_items(table(spark, base, "documents"), table(spark, base, "benchmark"))


def repeated_strings_job(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that a document with a smaller id has."""
    found = repeated_strings.without_repeats(table(spark, base, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select(
        "doc_id", (F.octet_length("kept") + n_removed).alias("n_bytes"), n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and a checksum of the repaired turns for each conv_id of ``conversations``, with turns or without."""
    summary, repaired = conversation_repair.repair_conversations(turns)
    lines = repaired.select(F.col("conv_id").cast("string").alias("conv"), "place", F.concat_ws(":", "role", "text").alias("line"))
    digests = lines.repartition("conv").sortWithinPartitions("conv", "place").mapInArrow(_line_digests, "conv string, digest string")
    same = [F.col(c).eqNullSafe(F.col("id").cast("string")) for c in ("conv", "conv_id")]
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return conversations.select(F.col("conv_id").alias("id")).distinct().join(summary, same[1], "left").join(digests, same[0], "left").select(
        F.col("id").alias("conv_id"), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )


def _line_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's lines, which arrive in order; only one line at a time is looked at."""
    last, digest, names = None, None, ["conv", "digest"]
    for batch in batches:
        done = []
        for conv, line in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
            if digest is not None and conv == last:
                digest.update(b"\n")
            else:
                if digest is not None:
                    done.append((last, digest.hexdigest()))
                last, digest = conv, hashlib.sha256()
            digest.update(line.encode())
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in done], pa.string()) for k in (0, 1)], names)
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([x], pa.string()) for x in (last, digest.hexdigest())], names)


def run_reports(docs: DataFrame) -> DataFrame:
    """How many periodic runs each document has, the longest of them, and checksums of all runs and of the collapsed text."""
    found = docs.select("doc_id", periodic_runs.periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    line = lambda r: F.concat(r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","), r["period"].cast("string"), F.lit("\n"))
    return found.withColumn("top", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("top.start")).alias("start"), "top.length", (-F.col("top.period")).alias("period"),
        F.expr("1000 * top.length div -top.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
