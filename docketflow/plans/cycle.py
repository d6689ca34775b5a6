"""One incremental ingest cycle over all lanes, resumable phase by phase.

Phases: open runs, recover stuck rows, discover and merge, queue, process (claims
first, then copies and replies), count and close runs, log. Every phase writes its
output to a new attempt folder below the cycle folder; a restarted cycle with the same
folder reads finished phases back instead of recomputing them, so copies, provider
calls and merges are never repeated, and nothing written is replaced.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow import schemas
from docketflow.operators import catalog as C
from docketflow.operators import discovery as D
from docketflow.operators import lifecycle as L
from docketflow.operators import reports as R
from docketflow.operators import runs as U
from docketflow.operators import transcripts as X
from docketflow.plans import steps as S
from docketflow.session import DEFAULT_AS_OF, prepare
from docketflow.sources.storage import written
from docketflow.sources.tables import Tables, read_rows, read_stored, table_path, write_rows, write_stored

PHASES = [
    "arguments", "runs_opened", "recovered", "discovered", "merged", "slug_rejects", "queue", "download_routes", "download_claimed",
    "download_rows", "downloaded", "transcribe_routes", "transcribe_claimed", "transcribe_rows", "transcribed",
    "videos", "transcripts", "job_runs", "job_logs",
]


INPUTS = [
    "videos", "transcripts", "job_runs", "job_logs", "archive_pages", "listing_pages", "source_probes", "transfer_outcomes",
    "provider_responses",
]


class StopCycle(Exception):
    """Raised when a cycle is asked to stop after a phase."""


class _Phases:
    def __init__(self, spark: SparkSession, out: str, until: str | None):
        self.spark, self.out, self.until = spark, out, until
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(out).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def completed(self, name: str) -> str | None:
        """The phase's first completely written attempt folder, if any."""
        folder = self._path(f"{self.out}/{name}")
        if not self._fs.exists(folder):
            return None
        done = sorted(
            st.getPath().getName() for st in self._fs.listStatus(folder)
            if st.getPath().getName().startswith("attempt=")
            and self._fs.exists(self._path(st.getPath(), "_SUCCESS"))
        )
        return f"{self.out}/{name}/{done[0]}" if done else None

    def done(self, name: str) -> bool:
        return self.completed(name) is not None

    def table(self, name: str, compute: Callable[[], DataFrame], stored: str | None = None,
              final: bool = False) -> DataFrame:
        """The phase's output: read back when complete, else computed, written and read back.

        Final tables are written lane-partitioned; intermediate rows as plain Parquet.
        """
        path = self.completed(name)
        if path is None:
            # A stopped run may have left a partial attempt; a new attempt never touches it.
            path = f"{self.out}/{name}/attempt={uuid.uuid4().hex}"
            df = compute()
            if stored and final:
                write_stored(df, path, stored)
            elif stored:
                write_rows(df, path, stored)
            else:
                df.write.parquet(path)
        if stored:
            result = read_stored(self.spark, path, stored) if final else read_rows(self.spark, path, stored)
        else:
            result = self.spark.read.parquet(path)
        if self.until == name:
            raise StopCycle(name)
        return result


def _lanes(t: Tables) -> DataFrame:
    """Every lane that has pages or videos: all that the cycle may process."""
    lanes = t.archive_pages.select("state", "source").unionByName(t.listing_pages.select("state", "source"))
    return lanes.unionByName(t.videos.select("state", "source")).distinct()


def _inputs(spark: SparkSession, base: str) -> str:
    """A checksum over the names, sizes and times of the input tables' files."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    digest = hashlib.sha256()
    for name in sorted(INPUTS):
        path = spark._jvm.org.apache.hadoop.fs.Path(table_path(base, name))
        for file in path.getFileSystem(conf).listStatus(path):
            digest.update(f"{name}/{file.getPath().getName()} {file.getLen()} {file.getModificationTime()}\n".encode())
    return digest.hexdigest()


def _log_rows(df: DataFrame, run_col: str, level: str, message) -> DataFrame:
    return df.select(F.col(run_col).alias("run_id"), F.lit(level).alias("level"), message.alias("message"))


def ingest_cycle(spark: SparkSession, base: str, out: str, as_of: str = DEFAULT_AS_OF, days: int = 1,
                 hours: int = schemas.DEFAULT_STUCK_HOURS, providers: tuple[str, ...] = ("voxline",),
                 executor: str = "worker-spark", until: str | None = None) -> dict[str, DataFrame]:
    """Run (or resume) one cycle; returns the next videos, transcripts, job_runs and job_logs.

    `until` names a phase after which the cycle stops (raising StopCycle), leaving its
    outputs for a later call with the same `out` to resume from. Finished phases belong to the arguments and
    input files they were made with; a call with others raises a ValueError and needs a new `out`.
    """
    if until is not None and until not in PHASES:
        raise ValueError(f"unknown phase {until!r}; phases are {', '.join(PHASES)}")
    prepare(spark)
    t = Tables(spark, base)
    ph = _Phases(spark, out, until)
    lanes = _lanes(t)
    arguments = {"as_of": as_of, "days": days, "hours": hours, "providers": ",".join(providers), "executor": executor, "inputs": _inputs(spark, base)}
    arguments = {name: str(value) for name, value in arguments.items()}
    first = ph.table("arguments", lambda: spark.createDataFrame(list(arguments.items()), "name string, value string").coalesce(1))
    changed = sorted(r["name"] for r in first.collect() if arguments.get(r["name"]) != r["value"])
    if changed:
        raise ValueError(f"{out} holds a cycle with other {', '.join(changed)}; resume it as it was started, or use a new folder")

    opened = ph.table("runs_opened", lambda: U.run_open(lanes, as_of, executor))
    lane_runs = opened.select(F.col("id").alias("run_id"), "state", "source")

    # Each phase stores only the rows it changed; the full catalog is rebuilt once at the end.
    reset = ph.table(
        "recovered",
        lambda: L.stuck_recovery(t.videos, as_of, hours).filter("was_reset").select(*schemas.VIDEO_COLUMNS),
        stored="videos",
    )
    catalog0 = C.apply_changes(t.videos, reset)

    batch = ph.table("discovered", lambda: D.discovered_batch(t.archive_pages, t.listing_pages, days))
    merge = cache(lambda: C.merge_discovered(catalog0, batch, as_of))
    merged_rows = ph.table("merged", lambda: merge().outcomes.select(*schemas.VIDEO_COLUMNS), stored="videos")
    ph.table("slug_rejects", lambda: merge().rejects)
    catalog1 = C.apply_changes(catalog0, merged_rows)

    queue = ph.table("queue", lambda: R.work_queue(catalog1))
    # Steps write what their outputs share, so each runs only if one of its phases is still open.
    claims = cache(lambda: S.download_claims(queue, catalog1, as_of))
    routes = ph.table("download_routes", lambda: claims()[0])
    claimed = ph.table("download_claimed", lambda: claims()[1], stored="videos")
    downloads = cache(lambda: S.download_results(routes, claimed, t.source_probes, t.transfer_outcomes, as_of))
    down_rows = ph.table("download_rows", lambda: downloads()[0])
    after_down = ph.table("downloaded", lambda: downloads()[1], stored="videos")
    ready = down_rows.filter(F.col("outcome").isin("downloaded", "reused")).select(
        "id", F.col("s3_key_after").alias("media_location")
    )
    t_claims = cache(lambda: S.transcription_claims(ready, after_down, t.transcripts, as_of))
    t_routes = ph.table("transcribe_routes", lambda: t_claims()[0])
    t_claimed = ph.table("transcribe_claimed", lambda: t_claims()[1], stored="videos")
    transcribed = cache(lambda: S.transcription_results(t_routes, t_claimed, t.provider_responses, as_of, list(providers)))
    t_rows = ph.table("transcribe_rows", lambda: transcribed()[0])
    t_done = ph.table("transcribed", lambda: transcribed()[1], stored="videos")
    final = ph.table(
        "videos", lambda: C.apply_changes(catalog1, C.apply_changes(after_down, t_done)), stored="videos", final=True
    )
    transcripts_out = ph.table("transcripts", lambda: X.transcript_upsert(t.transcripts, transcribed()[2], as_of), stored="transcripts", final=True)

    # Counters: discovered rows per lane, processed or failed per queued video.
    failed_video = down_rows.select("id", "state", "source", "outcome", "last_error_after").join(
        t_rows.select("id", F.col("decision").alias("t_decision"), F.col("last_error_after").alias("t_error")), "id", "left"
    ).withColumn(
        "counted",
        F.when(F.col("outcome").isin("failed", "permanent_failure") | F.coalesce(F.col("t_decision") == "reply_failed",
                                                                               F.lit(False)), "failed")
        .otherwise("processed"),
    ).withColumn("error", F.coalesce(F.col("t_error"), F.col("last_error_after")))
    per_lane_items = failed_video.groupBy("state", "source").agg(
        F.count_if(F.col("counted") == "processed").alias("processed"),
        F.count_if(F.col("counted") == "failed").alias("failed"),
        F.count(F.lit(1)).alias("queued"),
    )
    found = batch.groupBy("state", "source").agg(F.count(F.lit(1)).alias("discovered"))
    events = lane_runs.join(found, ["state", "source"], "left").join(per_lane_items, ["state", "source"], "left")
    counter_events = events.select(
        "run_id", F.explode(F.array(*[
            F.struct(F.lit(k).alias("kind"), F.coalesce(F.col(k), F.lit(0)).cast("int").alias("n"))
            for k in ["discovered", "processed", "failed"]
        ])).alias("e")
    ).select("run_id", F.monotonically_increasing_id().alias("seq"), "e.kind", "e.n",
             F.lit(as_of).cast("timestamp_ntz").alias("ts"))

    # A lane whose every page failed could not discover anything: its run fails.
    pages = D.failed_pages(t.archive_pages, t.listing_pages).groupBy("state", "source").agg(
        F.count(F.lit(1)).alias("failed_pages")
    )
    all_pages = t.archive_pages.select("state", "source").unionByName(t.listing_pages.select("state", "source")) \
        .groupBy("state", "source").agg(F.count(F.lit(1)).alias("pages"))
    crashed = lane_runs.join(pages, ["state", "source"]).join(all_pages, ["state", "source"]).filter(
        F.col("failed_pages") == F.col("pages")
    )

    log_parts = [
        _log_rows(lane_runs, "run_id", "INFO",
                  F.concat(F.lit("Job started for: "), F.col("state"), F.lit("-"), F.col("source"))),
        _log_rows(
            L.stuck_counts(reset.withColumn("was_reset", F.lit(True))).join(lane_runs, ["state", "source"]),
            "run_id", "WARN", F.col("warning"),
        ),
        _log_rows(events, "run_id", "INFO",
                  F.format_string("Discovered %d videos.", F.coalesce(F.col("discovered"), F.lit(0)))),
        _log_rows(events, "run_id", "INFO",
                  F.format_string("Found %d videos requiring processing.", F.coalesce(F.col("queued"), F.lit(0)))),
        _log_rows(
            failed_video.filter(F.col("counted") == "failed").join(lane_runs, ["state", "source"]),
            "run_id", "ERROR", F.concat(F.col("id"), F.lit(": "), F.coalesce(F.col("error"), F.lit(""))),
        ),
        _log_rows(crashed, "run_id", "ERROR",
                  F.format_string("CRITICAL JOB FAILURE: all %d pages of the lane failed", F.col("pages"))),
    ]

    @cache
    def new_logs() -> DataFrame:
        """The cycle's log lines, written: closing the runs and appending the lines both read them."""
        lines = reduce(DataFrame.unionByName, log_parts)
        return written(lines.withColumn("created_at", F.lit(as_of).cast("timestamp_ntz")), "cycle-logs")

    def close_runs() -> DataFrame:
        closed, _ = U.run_finalize(opened, counter_events, new_logs().withColumn("id", F.lit(0).cast("long")), as_of)
        return t.job_runs.unionByName(closed)

    runs_out = ph.table("job_runs", close_runs, stored="job_runs", final=True)

    def append_logs() -> DataFrame:
        _, crash_logs = U.run_finalize(opened, counter_events, new_logs().withColumn("id", F.lit(0).cast("long")), as_of)
        fresh = new_logs().unionByName(crash_logs.select("run_id", "level", "message", "created_at"))
        start = t.job_logs.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
        fresh = fresh.withColumn("id", start + 1 + F.monotonically_increasing_id())
        return t.job_logs.unionByName(fresh.select(*schemas.JOB_LOG_COLUMNS))

    logs_out = ph.table("job_logs", append_logs, stored="job_logs", final=True)
    return {"videos": final, "transcripts": transcripts_out, "job_runs": runs_out, "job_logs": logs_out,
            "runs_opened": opened}


def ingest_cycle_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """One cycle over the tables; returns the runs this cycle opened and closed."""
    from docketflow.session import fresh_dir

    prepare(spark)
    out = out or fresh_dir(spark, "ingest-cycle")
    result = ingest_cycle(spark, base, out)
    return result["job_runs"].join(result["runs_opened"].select("id"), "id", "left_semi")


def ingest_resume_job(spark: SparkSession, base: str, out: str | None = None,
                      stop_after: str = "download_claimed") -> DataFrame:
    """A cycle stopped after persisting its download claims, then resumed from its folder."""
    from docketflow.session import fresh_dir

    prepare(spark)
    out = out or fresh_dir(spark, "ingest-resume")
    try:
        ingest_cycle(spark, base, out, until=stop_after)
    except StopCycle:
        pass
    result = ingest_cycle(spark, base, out)
    return result["job_runs"].join(result["runs_opened"].select("id"), "id", "left_semi")
