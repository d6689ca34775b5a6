"""Run telemetry: opening and closing runs, counters, logs, summaries and health reports.

Run times are wall-clock UTC (`timestamp_ntz`). Counters are recomputed from
counter events as absolute values, so replays and late events never double count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketflow import schemas
from docketflow.functions.ids import stable_id
from docketflow.functions.text import first_line
from docketflow.operators.ranking import ordered_position, top_per_group

LANE = ["state", "source"]
CRASH_PREFIX = "CRITICAL JOB FAILURE: "
COUNTER_KINDS = {"discovered": "items_discovered", "processed": "items_processed", "failed": "items_failed"}


def _ntz(value: str) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def run_open(lanes: DataFrame, as_of: str, executor: str = "worker-spark") -> DataFrame:
    """One new `running` row per lane with zero counters."""
    return lanes.select(*LANE).distinct().select(
        stable_id("run", F.col("state"), F.col("source"), F.lit(as_of), F.lit(executor)).alias("id"),
        "state", "source", F.lit(executor).alias("executor"), _ntz(as_of).alias("start_time"),
        F.lit(None).cast("timestamp_ntz").alias("end_time"), F.lit("running").alias("status"),
        F.lit(0).alias("items_discovered"), F.lit(0).alias("items_processed"), F.lit(0).alias("items_failed"),
        F.lit(None).cast("string").alias("error_summary"),
    )


def run_open_logs(opened: DataFrame, as_of: str) -> DataFrame:
    """The INFO line each opened run writes."""
    return opened.select(
        F.col("id").alias("run_id"), F.lit("INFO").alias("level"),
        F.concat(F.lit("Job started for: "), F.col("state"), F.lit("-"), F.col("source")).alias("message"),
        _ntz(as_of).alias("created_at"),
    )


def number_logs(logs: DataFrame) -> DataFrame:
    """Adds `seq`, each run's 1-based message order by created_at (NULLs last), then id."""
    return ordered_position(logs, ["run_id"], [F.asc_nulls_last("created_at"), F.asc("id")], name="seq").withColumn(
        "seq", F.col("seq").cast("long")
    )


def run_log(logs: DataFrame, runs: DataFrame) -> DataFrame:
    """Log rows of known runs, numbered per run; rows without a known run are dropped."""
    known = logs.filter(F.col("run_id").isNotNull()).join(
        runs.select(F.col("id").alias("run_id")).distinct(), "run_id", "left_semi"
    )
    return number_logs(known).select("run_id", "seq", "id", "level", "message", "created_at")


def event_totals(events: DataFrame) -> DataFrame:
    """Per run, sums of n by kind (exact kind match; copies by seq once; NULL n as 0)."""
    ev = events.dropDuplicates(["seq"]).filter(F.col("kind").isin(list(COUNTER_KINDS)))
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return ev.groupBy("run_id").agg(
        *[F.sum(F.when(F.col("kind") == k, n).otherwise(F.lit(0))).alias(c) for k, c in COUNTER_KINDS.items()]
    )


def run_counters(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Every run with its counters replaced by event totals (0 without events)."""
    totals = event_totals(events).withColumnRenamed("run_id", "id")
    joined = runs.drop(*COUNTER_KINDS.values()).join(totals, "id", "left")
    return joined.select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) if c in COUNTER_KINDS.values() else F.col(c)
          for c in schemas.JOB_RUN_COLUMNS]
    )


def fatal_errors(logs: DataFrame) -> DataFrame:
    """Per run, the earliest crash message (created_at, then id), without its prefix."""
    crashes = logs.filter(F.col("message").startswith(CRASH_PREFIX) & F.col("run_id").isNotNull())
    order = F.struct(F.col("created_at").isNull(), F.col("created_at"), F.col("id"))
    first = crashes.groupBy("run_id").agg(F.min_by("message", order).alias("message"))
    return first.select(
        F.col("run_id").alias("id"), F.substring(F.col("message"), len(CRASH_PREFIX) + 1, 1 << 30).alias("fatal")
    )


def run_finalize(runs: DataFrame, events: DataFrame, logs: DataFrame, as_of: str) -> tuple[DataFrame, DataFrame]:
    """Close `running` runs: failed on a crash, completed_with_errors with failed items, else completed.

    Returns (next runs, 'Fatal crash' ERROR lines of failed runs).
    """
    counted = run_counters(runs, events).join(fatal_errors(logs), "id", "left")
    closing = F.coalesce(F.col("status") == "running", F.lit(False))
    new_status = (
        F.when(F.col("fatal").isNotNull(), F.lit("failed"))
        .when(F.col("items_failed") > 0, F.lit("completed_with_errors"))
        .otherwise(F.lit("completed"))
    )
    out = counted.select(
        *[
            F.when(closing, new_status).otherwise(F.col("status")).alias("status") if c == "status"
            else F.when(closing, _ntz(as_of)).otherwise(F.col("end_time")).alias("end_time") if c == "end_time"
            else F.when(closing, F.col("fatal")).otherwise(F.col("error_summary")).alias("error_summary")
            if c == "error_summary"
            else F.col(c)
            for c in schemas.JOB_RUN_COLUMNS
        ],
        (closing & F.col("fatal").isNotNull()).alias("_crashed"),
        F.col("fatal"),
    )
    crash_logs = out.filter("_crashed").select(
        F.col("id").alias("run_id"), F.lit("ERROR").alias("level"),
        F.concat(F.lit("Fatal crash: "), F.col("fatal")).alias("message"), _ntz(as_of).alias("created_at"),
    )
    return out.select(*schemas.JOB_RUN_COLUMNS), crash_logs


def _seconds(runs: DataFrame) -> Column:
    """Whole seconds from start_time to end_time, truncated toward zero."""
    micros = F.unix_micros(F.col("end_time").cast("timestamp")) - F.unix_micros(F.col("start_time").cast("timestamp"))
    return (micros / F.lit(1_000_000)).cast("long")


def run_summary(runs: DataFrame) -> DataFrame:
    """Per run: counters, need-work, duration in seconds and as 'Mm Ss' text, error summary."""
    secs = _seconds(runs)
    minutes = F.floor(secs / 60).cast("long")
    rest = (secs - minutes * 60).cast("long")
    text = (
        F.when(F.col("end_time").isNull() | (F.col("end_time") < F.col("start_time")), F.lit("0s"))
        .when(minutes > 0, F.format_string("%dm %ds", minutes, rest))
        .otherwise(F.format_string("%ds", rest))
    )
    return runs.select(
        "id", "state", "source", "status",
        F.col("items_discovered").alias("found"), F.col("items_processed").alias("ok"),
        F.col("items_failed").alias("fail"),
        (F.col("items_processed") + F.col("items_failed")).alias("need_work"),
        F.when(F.col("end_time").isNotNull(), secs).alias("duration_seconds"),
        text.alias("duration_text"), "error_summary",
    )


def daily_summary(runs: DataFrame, as_of: str, days: int = 7) -> DataFrame:
    """Per lane and start date over runs started strictly within `days` before as_of."""
    start = _ntz(as_of) - F.make_dt_interval(days=F.lit(days))
    recent = runs.filter(F.col("start_time") > start)
    work = F.col("items_processed").cast("long") + F.col("items_failed").cast("long")
    agg = recent.groupBy("state", "source", F.to_date("start_time").alias("run_date")).agg(
        F.count(F.lit(1)).cast("int").alias("runs_count"),
        F.sum(F.col("items_discovered").cast("long")).alias("total_found"),
        F.sum(F.col("items_processed").cast("long")).alias("total_success"),
        F.sum(F.col("items_failed").cast("long")).alias("total_failures"),
        F.sum(work).alias("_work"),
    )
    pct = F.when(
        F.coalesce(F.col("_work"), F.lit(0)) != 0,
        F.round(
            F.col("total_success").cast("decimal(38,10)") * F.lit(100) / F.col("_work").cast("decimal(38,10)"), 1
        ),
    ).try_cast("decimal(4,1)")  # NULL counters can leave less work than successes: no percentage then
    return agg.select(
        "state", "source", "run_date", "runs_count", "total_found", "total_success", "total_failures",
        pct.alias("success_rate_pct"),
    ).orderBy(F.desc("run_date"), "state", "source")


def health_report(summary: DataFrame) -> DataFrame:
    """Adds to-do, a displayed percentage (100 when no work) and a green, yellow or red band."""
    ok = F.coalesce(F.col("total_success"), F.lit(0))
    fail = F.coalesce(F.col("total_failures"), F.lit(0))
    to_do = ok + fail
    band = F.when(fail == 0, "green").when(F.lit(5) * ok >= F.lit(4) * to_do, "yellow").otherwise("red")
    return summary.select(
        "state", "source", "run_date", "runs_count", "total_found", to_do.cast("long").alias("to_do"),
        "total_success", "total_failures",
        F.when(to_do == 0, F.lit(100.0).cast("decimal(4,1)")).otherwise(F.col("success_rate_pct")).alias("success_pct"),
        band.alias("band"),
    ).orderBy(F.desc("run_date"), "state", "source")


def lane_health_trend(runs: DataFrame, as_of: str, weeks: int = 8) -> DataFrame:
    """Per lane and week (Monday start) of the last `weeks` weeks: runs, ok and failed items, success
    percentage, and its change from the lane's previous reported week.

    The window orders one lane's weekly rows, at most `weeks` of them.
    """
    start = F.date_trunc("week", _ntz(as_of)) - F.make_dt_interval(days=F.lit(7 * (weeks - 1)))
    recent = runs.filter(F.col("start_time") >= start)
    ok = F.coalesce(F.col("items_processed"), F.lit(0)).cast("long")
    bad = F.coalesce(F.col("items_failed"), F.lit(0)).cast("long")
    weekly = recent.groupBy("state", "source", F.to_date(F.date_trunc("week", "start_time")).alias("week")).agg(
        F.count(F.lit(1)).alias("runs"), F.sum(ok).alias("ok"), F.sum(bad).alias("failed")
    )
    pct = F.when(
        (F.col("ok") + F.col("failed")) > 0,
        F.round(F.col("ok").cast("decimal(38,10)") * 100 / (F.col("ok") + F.col("failed")).cast("decimal(38,10)"), 1),
    ).cast("decimal(4,1)")
    w = Window.partitionBy("state", "source").orderBy("week")
    return weekly.withColumn("success_pct", pct).withColumn(
        "change_pct", (F.col("success_pct") - F.lag("success_pct").over(w)).cast("decimal(5,1)")
    ).select("state", "source", "week", "runs", "ok", "failed", "success_pct", "change_pct")


def stale_runs(runs: DataFrame, logs: DataFrame, as_of: str, hours: int = 10) -> DataFrame:
    """Runs still open (running or NULL status, no end) that started more than `hours` before as_of."""
    limit = _ntz(as_of) - F.make_dt_interval(hours=F.lit(hours))
    stale = runs.filter(
        F.coalesce(F.col("status") == "running", F.col("status").isNull())
        & F.col("end_time").isNull()
        & (F.col("start_time") < limit)
    )
    per_run = logs.filter(F.col("run_id").isNotNull()).groupBy(F.col("run_id").alias("id")).agg(
        F.max("created_at").alias("last_log_at"), F.count(F.lit(1)).alias("log_rows")
    )
    age = F.floor(
        (F.unix_micros(_ntz(as_of).cast("timestamp")) - F.unix_micros(F.col("start_time").cast("timestamp")))
        / F.lit(3_600_000_000)
    ).cast("long")
    return stale.join(per_run, "id", "left").select(
        "id", "state", "source", "executor", "start_time", age.alias("age_hours"), "last_log_at",
        F.coalesce(F.col("log_rows"), F.lit(0)).cast("long").alias("log_rows"),
    )


def counter_reconcile(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Runs whose stored counters differ from their event totals (a NULL counter always differs)."""
    totals = event_totals(events).withColumnRenamed("run_id", "id")
    stored = runs.select("id", "state", "source", *[F.col(c).alias(f"stored_{k}") for k, c in COUNTER_KINDS.items()])
    j = stored.join(totals.select("id", *[F.col(c).alias(f"_ev_{k}") for k, c in COUNTER_KINDS.items()]), "id", "left")
    differs = F.lit(False)
    cols = []
    for k in COUNTER_KINDS:
        ev = F.coalesce(F.col(f"_ev_{k}"), F.lit(0)).cast("long")
        cols += [f"stored_{k}", ev.alias(f"event_{k}")]
        differs = differs | F.coalesce(F.col(f"stored_{k}").cast("long") != ev, F.lit(True))
    return j.filter(differs).select("id", "state", "source", *cols)


def run_duration_quantiles(runs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per lane: exact count and max, approximate p50, p90, p99 of closed run durations in seconds."""
    closed = runs.filter(F.col("end_time").isNotNull() & (F.col("end_time") >= F.col("start_time")))
    secs = _seconds(closed)
    q = F.percentile_approx(secs, [0.5, 0.9, 0.99], accuracy)
    return closed.groupBy(*LANE).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"), F.max(secs).alias("max_seconds")
    ).select(
        *LANE, "n", F.col("_q")[0].cast("long").alias("p50"), F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"), "max_seconds",
    )


def log_level_daily(logs: DataFrame) -> DataFrame:
    rows = logs.filter(F.col("created_at").isNotNull())
    return rows.groupBy(F.to_date("created_at").alias("day"), "level").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("run_id").alias("runs"),
        F.count_if(F.col("run_id").isNull()).cast("long").alias("orphan_messages"),
    )


def run_error_logs(logs: DataFrame, k: int = 5) -> DataFrame:
    """Per run, its k latest ERROR lines (created_at descending, NULLs last, then id descending)."""
    errs = logs.filter(F.col("run_id").isNotNull() & (F.col("level") == "ERROR"))
    ranked = top_per_group(errs, ["run_id"], [F.desc_nulls_last("created_at"), F.desc("id")], k)
    return ranked.select("run_id", "rank", "id", "created_at", first_line(F.col("message")).alias("first_line"))


# Reference SQL (DuckDB dialect) over the stored tables, used by the tests to check these reports.
DAILY_SUMMARY_SQL = """
SELECT state, source, CAST(start_time AS DATE) AS run_date, CAST(count(*) AS INT) AS runs_count,
       CAST(sum(items_discovered) AS BIGINT) AS total_found, CAST(sum(items_processed) AS BIGINT) AS total_success,
       CAST(sum(items_failed) AS BIGINT) AS total_failures,
       CAST(CASE WHEN coalesce(sum(CAST(items_processed AS BIGINT) + items_failed), 0) = 0 THEN NULL
            ELSE round(CAST(sum(items_processed) AS DECIMAL(38, 10)) * 100
                       / CAST(sum(CAST(items_processed AS BIGINT) + items_failed) AS DECIMAL(38, 10)), 1) END
            AS DECIMAL(4, 1)) AS success_rate_pct
FROM job_runs
WHERE start_time > TIMESTAMP '2027-01-01 00:00:00' - INTERVAL 7 DAY
GROUP BY state, source, CAST(start_time AS DATE)
"""

HEALTH_REPORT_SQL = f"""
WITH d AS ({DAILY_SUMMARY_SQL})
SELECT state, source, run_date, runs_count, total_found,
       CAST(coalesce(total_success, 0) + coalesce(total_failures, 0) AS BIGINT) AS to_do,
       total_success, total_failures,
       CASE WHEN coalesce(total_success, 0) + coalesce(total_failures, 0) = 0 THEN CAST(100.0 AS DECIMAL(4, 1))
            ELSE success_rate_pct END AS success_pct,
       CASE WHEN coalesce(total_failures, 0) = 0 THEN 'green'
            WHEN 5 * coalesce(total_success, 0) >= 4 * (coalesce(total_success, 0) + coalesce(total_failures, 0))
            THEN 'yellow' ELSE 'red' END AS band
FROM d
"""

RUN_SUMMARY_SQL = """
SELECT id, state, source, status, items_discovered AS found, items_processed AS ok, items_failed AS fail,
       items_processed + items_failed AS need_work,
       CASE WHEN end_time IS NULL THEN NULL
            ELSE CAST(trunc((epoch_us(end_time) - epoch_us(start_time)) / 1000000.0) AS BIGINT) END AS duration_seconds,
       CASE WHEN end_time IS NULL OR end_time < start_time THEN '0s'
            WHEN (epoch_us(end_time) - epoch_us(start_time)) // 60000000 > 0
            THEN CAST((epoch_us(end_time) - epoch_us(start_time)) // 60000000 AS VARCHAR) || 'm '
                 || CAST(((epoch_us(end_time) - epoch_us(start_time)) // 1000000) % 60 AS VARCHAR) || 's'
            ELSE CAST((epoch_us(end_time) - epoch_us(start_time)) // 1000000 AS VARCHAR) || 's' END AS duration_text,
       error_summary
FROM job_runs
"""

EVENT_TOTALS_SQL = """
SELECT run_id,
       sum(CASE WHEN kind = 'discovered' THEN coalesce(n, 0) ELSE 0 END) AS d,
       sum(CASE WHEN kind = 'processed' THEN coalesce(n, 0) ELSE 0 END) AS p,
       sum(CASE WHEN kind = 'failed' THEN coalesce(n, 0) ELSE 0 END) AS f
FROM (SELECT DISTINCT ON (seq) * FROM run_events) GROUP BY run_id
"""

RUN_COUNTERS_SQL = f"""
SELECT r.id, r.state, r.source, r.executor, r.start_time, r.end_time, r.status,
       CAST(coalesce(e.d, 0) AS INT) AS items_discovered, CAST(coalesce(e.p, 0) AS INT) AS items_processed,
       CAST(coalesce(e.f, 0) AS INT) AS items_failed, r.error_summary
FROM job_runs r LEFT JOIN ({EVENT_TOTALS_SQL}) e ON e.run_id = r.id
"""

COUNTER_RECONCILE_SQL = f"""
SELECT r.id, r.state, r.source,
       r.items_discovered AS stored_discovered, CAST(coalesce(e.d, 0) AS BIGINT) AS event_discovered,
       r.items_processed AS stored_processed, CAST(coalesce(e.p, 0) AS BIGINT) AS event_processed,
       r.items_failed AS stored_failed, CAST(coalesce(e.f, 0) AS BIGINT) AS event_failed
FROM job_runs r LEFT JOIN ({EVENT_TOTALS_SQL}) e ON e.run_id = r.id
WHERE r.items_discovered IS DISTINCT FROM coalesce(e.d, 0) OR r.items_processed IS DISTINCT FROM coalesce(e.p, 0)
   OR r.items_failed IS DISTINCT FROM coalesce(e.f, 0)
"""

STALE_RUNS_SQL = """
SELECT r.id, r.state, r.source, r.executor, r.start_time,
       CAST((epoch_us(TIMESTAMP '2027-01-01 00:00:00') - epoch_us(r.start_time)) // 3600000000 AS BIGINT) AS age_hours,
       l.last_log_at, CAST(coalesce(l.log_rows, 0) AS BIGINT) AS log_rows
FROM job_runs r
LEFT JOIN (SELECT run_id, max(created_at) AS last_log_at, count(*) AS log_rows FROM job_logs
           WHERE run_id IS NOT NULL GROUP BY run_id) l ON l.run_id = r.id
WHERE (r.status = 'running' OR r.status IS NULL) AND r.end_time IS NULL
  AND r.start_time < TIMESTAMP '2027-01-01 00:00:00' - INTERVAL 10 HOUR
"""

RUN_LOG_SQL = """
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY created_at ASC NULLS LAST, id) AS seq,
       id, level, message, created_at
FROM job_logs WHERE run_id IN (SELECT id FROM job_runs)
"""

LOG_LEVEL_DAILY_SQL = """
SELECT CAST(created_at AS DATE) AS day, level, count(*) AS messages, count(DISTINCT run_id) AS runs,
       CAST(count(*) FILTER (WHERE run_id IS NULL) AS BIGINT) AS orphan_messages
FROM job_logs WHERE created_at IS NOT NULL GROUP BY ALL
"""

RUN_ERROR_LOGS_SQL = """
SELECT run_id, CAST(rank AS INT) AS rank, id, created_at, first_line FROM (
  SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY created_at DESC NULLS LAST, id DESC) AS rank,
         id, created_at, regexp_extract(message, '^([^\\r\\n]*)', 1) AS first_line
  FROM job_logs WHERE run_id IS NOT NULL AND level = 'ERROR') WHERE rank <= 5
"""

LANE_HEALTH_TREND_SQL = """
WITH w AS (
  SELECT state, source, CAST(date_trunc('week', start_time) AS DATE) AS week, count(*) AS runs,
         CAST(sum(coalesce(items_processed, 0)) AS BIGINT) AS ok, CAST(sum(coalesce(items_failed, 0)) AS BIGINT) AS failed
  FROM job_runs
  WHERE start_time >= date_trunc('week', TIMESTAMP '2027-01-01 00:00:00') - INTERVAL 49 DAY
  GROUP BY ALL),
p AS (
  SELECT *, CAST(CASE WHEN ok + failed > 0 THEN round(CAST(ok AS DECIMAL(38, 10)) * 100 / (ok + failed), 1) END
                 AS DECIMAL(4, 1)) AS success_pct FROM w)
SELECT state, source, week, runs, ok, failed, success_pct,
       CAST(success_pct - lag(success_pct) OVER (PARTITION BY state, source ORDER BY week) AS DECIMAL(5, 1)) AS change_pct
FROM p
"""
