"""The scheduled ingest: named lanes, each with a run of its own that can fail without stopping the others."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow import schemas
from docketflow.operators import catalog as C
from docketflow.operators import discovery as D
from docketflow.operators import lifecycle as L
from docketflow.operators import runs as U
from docketflow.operators.reports import eligible
from docketflow.plans.jobs import process_queue
from docketflow.session import DEFAULT_AS_OF, fresh_dir, prepare
from docketflow.sources import pages as P
from docketflow.sources.storage import written
from docketflow.sources.tables import Tables, distinct_videos, write_stored

LANE = ["state", "source"]
COUNTS = ["recovered", "discovered", "queued", "processed", "failed"]
Lane = tuple[str, str]


def _count(name: str, condition: Column | None = None) -> Column:
    return (F.count(F.lit(1)) if condition is None else F.count_if(condition)).alias(name)


def _run_logs(runs: DataFrame, failures: DataFrame, as_of: str) -> DataFrame:
    """The log lines of closed runs: a fixed few for each, and one for each failed video."""
    ok = F.col("error_summary").isNull()
    lines = [
        ("INFO", F.lit(True), F.format_string("Job started for: %s-%s", "state", "source")),
        ("WARN", F.col("recovered") > 0, F.format_string("Reset %d stuck videos to FAILED state.", "recovered")),
        ("INFO", ok, F.format_string("Discovered %d videos.", "discovered")),
        ("INFO", ok, F.format_string("Found %d videos requiring processing.", "queued")),
        ("ERROR", ~ok, F.concat(F.lit("CRITICAL JOB FAILURE: "), "error_summary")),
    ]
    entries = [F.when(when, F.struct(F.lit(level).alias("level"), text.alias("message"))) for level, when, text in lines]
    fixed = runs.select(F.col("id").alias("run_id"), F.explode(F.array_compact(F.array(*entries))).alias("e")).select("run_id", "e.*")
    failed = failures.join(runs.select(*LANE, F.col("id").alias("run_id")), LANE).select(
        "run_id", F.lit("ERROR").alias("level"), F.concat_ws(": ", "id", "last_error").alias("message")
    )
    return fixed.unionByName(failed).withColumn("created_at", F.lit(as_of).cast("timestamp_ntz"))


def scheduled_runs(
    spark: SparkSession, t: Tables, out: str, lanes: Iterable[Lane] | None = None, days: int = 1,
    stuck_hours: int = schemas.DEFAULT_STUCK_HOURS, max_retries: int = schemas.DEFAULT_MAX_RETRIES,
    as_of: str = DEFAULT_AS_OF, providers: Iterable[str] = ("voxline",), executor: str = "scheduler",
    adapters: Mapping[Lane, Callable[[SparkSession], DataFrame]] | None = None,
) -> DataFrame:
    """Recovers, discovers and processes the named lanes (by default all); returns each lane's closed run and counts.

    The next catalog, transcripts, runs and logs are written below ``out``. ``adapters`` adds sources beside
    the landed pages: for a lane, a function that returns its discovered videos (see schemas.DISCOVERED).
    A lane without a readable page or an adapter fails once its stuck videos are released.
    """
    adapters = adapters or {}
    archive, listing = t.archive_pages, t.listing_pages
    pages = archive.select(*LANE).unionByName(listing.select(*LANE))
    if lanes is None:
        named = pages.unionByName(t.videos.select(*LANE))
    else:
        named = spark.createDataFrame(list(lanes), "state string, source string")
    readable = archive.filter(P.archive_page_ok(archive)).select(*LANE).unionByName(listing.select(*LANE))
    if adapters:
        readable = readable.unionByName(spark.createDataFrame(list(adapters), "state string, source string"))
    named = written(
        named.distinct().join(pages.groupBy(*LANE).agg(_count("pages")), LANE, "left")
        .join(readable.distinct().withColumn("ready", F.lit(True)), LANE, "left"),
        "scheduled-lanes",
    )
    ready = named.filter("ready").select(*LANE)

    in_lanes = t.videos.join(named.select(*LANE), LANE, "left_semi").select(*schemas.VIDEO_COLUMNS)
    released = written(L.stuck_recovery(in_lanes, as_of, stuck_hours).filter("was_reset"), "released")
    catalog = C.apply_changes(t.videos, released)

    archive, listing = (x.join(ready, LANE, "left_semi").select(*x.columns) for x in (archive, listing))
    batch = D.discovered_batch(archive, listing, days)
    for (state, source), discover in adapters.items():
        found = discover(spark).filter((F.col("state") == state) & (F.col("source") == source))
        batch = batch.unionByName(found.join(ready, LANE, "left_semi").select(*schemas.DISCOVERED_COLUMNS))
    batch = written(batch, "discovered")
    merge = C.merge_discovered(catalog, batch, as_of)
    merge.rejects.write.parquet(f"{out}/slug_rejects")
    merged = written(merge.outcomes.select(*schemas.VIDEO_COLUMNS), "merged")
    catalog = C.apply_changes(catalog, merged)

    queue = written(
        distinct_videos(catalog.filter(eligible(max_retries)), *LANE).join(ready, LANE, "left_semi"), "scheduled-queue"
    )
    rows, videos, _ = process_queue(
        spark, t, out, as_of, list(providers), videos=catalog, queue=queue, max_retries=max_retries
    )
    rows = written(rows, "scheduled-results")

    parts = [
        released.groupBy(*LANE).agg(_count("recovered")),
        batch.groupBy(*LANE).agg(_count("discovered")),
        queue.groupBy(*LANE).agg(_count("queued")),
        rows.groupBy(*LANE).agg(_count("processed", F.col("counted") == "processed"), _count("failed", F.col("counted") == "failed")),
    ]
    counted = named
    for part in parts:
        counted = counted.join(part, LANE, "left")
    counted = counted.fillna(0, [*COUNTS, "pages"])
    error = F.when(F.col("ready").isNull(), F.when(F.col("pages") == 0, "no landed page").otherwise(
        F.format_string("all %d archive pages failed", "pages")))
    status = F.when(F.col("ready").isNull(), "failed").when(F.col("failed") > 0, "completed_with_errors").otherwise("completed")
    opened = U.run_open(named, as_of, executor).select("id", *LANE, "executor", "start_time")
    runs = written(
        opened.join(counted.select(*LANE, *COUNTS, status.alias("status"), error.alias("error_summary")), LANE), "scheduled-runs"
    )

    closed = runs.select(
        "id", *LANE, "executor", "start_time", F.lit(as_of).cast("timestamp_ntz").alias("end_time"), "status",
        *[F.col(a).cast("int").alias(b) for a, b in
          (("discovered", "items_discovered"), ("processed", "items_processed"), ("failed", "items_failed"))],
        "error_summary",
    )
    write_stored(t.job_runs.unionByName(closed), f"{out}/job_runs", "job_runs")
    failures = rows.filter(F.col("counted") == "failed").select("id", *LANE).join(videos.select("id", "last_error"), "id")
    last = t.job_logs.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    logs = _run_logs(runs, failures, as_of).withColumn("id", F.lit(last) + 1 + F.monotonically_increasing_id())
    write_stored(t.job_logs.unionByName(logs.select(*schemas.JOB_LOG_COLUMNS)), f"{out}/job_logs", "job_logs")
    return runs


def scheduled_runs_job(spark: SparkSession, base: str, lanes: Iterable[Lane] | None = None) -> DataFrame:
    """One scheduled ingest of the named lanes, by default of all."""
    runs = scheduled_runs(prepare(spark), Tables(spark, base), fresh_dir(spark, "scheduled"), lanes)
    return runs.select(*LANE, "status", *COUNTS, "error_summary")
