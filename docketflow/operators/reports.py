"""Catalog reports: work queue, backlog, abandoned videos, status and failure breakdowns.

All reports read the catalog with exact copies counted once and group by lane
(state, source) with values compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketflow import schemas
from docketflow.functions.text import JS_SPACE, first_line, js_trim, shorten
from docketflow.operators.lifecycle import CLASSIFIED_ERRORS_SQL, failure_classify
from docketflow.operators.ranking import ordered_position, top_per_group
from docketflow.sources.tables import distinct_videos

LANE = ["state", "source"]


def eligible(max_retries: int = schemas.DEFAULT_MAX_RETRIES):
    """Unfinished and within the retry limit (in-flight and unknown statuses included)."""
    return (
        ~F.coalesce(F.col("status").isin("completed", "permanent_failure"), F.lit(False))
        & F.coalesce(F.col("retry_count") < max_retries, F.lit(False))
    )


def work_queue(videos: DataFrame, limit: int = schemas.DEFAULT_QUEUE_LIMIT,
               max_retries: int = schemas.DEFAULT_MAX_RETRIES) -> DataFrame:
    """Per lane, the `limit` oldest eligible hearings (NULL dates last, then id)."""
    rows = distinct_videos(videos.filter(eligible(max_retries)), "state", "source", "status", "retry_count",
                           "hearing_date")
    ranked = top_per_group(rows, LANE, [F.asc_nulls_last("hearing_date"), F.asc("id")], limit)
    return ranked.select("state", "source", "rank", "id", "status", "retry_count", "hearing_date")


def lane_backlog(videos: DataFrame, max_retries: int = schemas.DEFAULT_MAX_RETRIES) -> DataFrame:
    """Per lane: eligible, in-flight, completed, pending, permanent, abandoned and unknown-status counts."""
    v = distinct_videos(videos, "state", "source", "status", "retry_count", "hearing_date")
    st = F.col("status")
    return v.groupBy(*LANE).agg(
        F.count_if(eligible(max_retries)).alias("eligible"),
        F.count_if(st.isin("downloading", "downloaded", "transcribing")).alias("in_flight"),
        F.count_if(st == "completed").alias("completed"),
        F.count_if(st == "pending").alias("pending"),
        F.count_if(st == "permanent_failure").alias("permanent"),
        F.count_if((st == "failed") & (F.col("retry_count") >= max_retries)).alias("abandoned"),
        F.count_if(~F.coalesce(st.isin(schemas.VIDEO_STATUSES), F.lit(False))).alias("other_status"),
        F.min(F.when(eligible(max_retries), F.col("hearing_date"))).alias("oldest_eligible"),
    ).select(*LANE, *[F.col(c).cast("long").alias(c) for c in
                      ["eligible", "in_flight", "completed", "pending", "permanent", "abandoned", "other_status"]],
             "oldest_eligible")


def abandoned_videos(videos: DataFrame, max_retries: int = schemas.DEFAULT_MAX_RETRIES) -> DataFrame:
    """Failed videos with retries used up, per lane newest hearing first (NULL dates first), ranked."""
    rows = distinct_videos(
        videos.filter((F.col("status") == "failed") & F.coalesce(F.col("retry_count") >= max_retries, F.lit(False))),
        "state", "source", "title", "slug", "retry_count", "last_error", "hearing_date",
    )
    ranked = ordered_position(rows, LANE, [F.desc_nulls_first("hearing_date"), F.asc("id")])
    return ranked.select("state", "source", "rank", "id", "title", "slug", "retry_count", "last_error", "hearing_date")


def abandoned_report(abandoned: DataFrame) -> DataFrame:
    """Readable abandoned rows: short id, UTC day, shortened title and one-line error, lane total."""
    error = F.coalesce(F.col("last_error"), F.lit("No error logged"))
    error = shorten(js_trim(F.regexp_replace(error, r"[\r\n]+", " ")), 40)
    totals = abandoned.groupBy(*LANE).agg(F.count(F.lit(1)).alias("total"))
    return abandoned.join(totals, LANE).select(
        "state", "source", "rank",
        F.substring("id", 1, 8).alias("short_id"),
        F.to_date("hearing_date").alias("hearing_day"),
        F.col("retry_count").alias("retries"),
        shorten(F.col("title"), 50).alias("title"),
        error.alias("error"),
        F.col("total").cast("long").alias("total"),
    )


def queue_age(videos: DataFrame, as_of: str, max_retries: int = schemas.DEFAULT_MAX_RETRIES,
              hours: int = schemas.DEFAULT_STUCK_HOURS) -> DataFrame:
    """Per lane, how long queued work has waited: eligible rows, oldest hearing and update, idle hours.

    `stale_in_flight` counts eligible rows in downloading or transcribing idle longer than
    `hours`, the rows the next stuck-row recovery will release.
    """
    rows = distinct_videos(videos.filter(eligible(max_retries)), "state", "source", "status", "hearing_date",
                           "updated_at")
    as_of_ts = F.lit(as_of).cast("timestamp")
    idle_micros = F.unix_micros(as_of_ts) - F.unix_micros(F.col("updated_at"))
    stale = F.col("status").isin("downloading", "transcribing") & (idle_micros > F.lit(hours * 3_600_000_000))
    return rows.groupBy(*LANE).agg(
        F.count(F.lit(1)).alias("eligible"),
        F.min("hearing_date").alias("oldest_hearing"),
        F.min("updated_at").alias("oldest_update"),
        F.floor(F.max(idle_micros) / F.lit(3_600_000_000)).cast("long").alias("max_idle_hours"),
        F.count_if(F.coalesce(stale, F.lit(False))).cast("long").alias("stale_in_flight"),
    )


def lane_status_counts(videos: DataFrame) -> DataFrame:
    v = distinct_videos(videos, "state", "source", "status", "s3_key", "retry_count", "updated_at")
    has_key = F.coalesce(F.col("s3_key") != "", F.lit(False))
    return v.groupBy("state", "source", "status").agg(
        F.count(F.lit(1)).alias("videos"),
        F.count_if(has_key).cast("long").alias("with_key"),
        F.max("retry_count").alias("max_retry"),
        F.max("updated_at").alias("last_update"),
    )


def retry_histogram(videos: DataFrame) -> DataFrame:
    return distinct_videos(videos, "state", "source", "status", "retry_count").groupBy(
        "state", "source", "status", "retry_count").agg(
        F.count(F.lit(1)).alias("videos")
    )


def top_error_messages(videos: DataFrame, k: int = 10) -> DataFrame:
    """Per lane, the k most common first lines of last errors of failed videos."""
    rows = distinct_videos(
        videos.filter(F.col("status").isin("failed", "permanent_failure") & F.col("last_error").isNotNull()),
        "state", "source", "last_error",
    )
    counted = rows.groupBy(*LANE, js_trim(first_line(F.col("last_error"))).alias("message")).agg(
        F.count(F.lit(1)).alias("videos")
    )
    ranked = top_per_group(counted, LANE, [F.desc("videos"), F.asc("message")], k)
    return ranked.select("state", "source", "rank", "message", "videos")


def daily_ingest_volume(videos: DataFrame) -> DataFrame:
    """Per lane and UTC creation day: rows added, completed, and the lower median lag in whole days."""
    v = distinct_videos(videos.filter(F.col("created_at").isNotNull()), "state", "source", "created_at",
                        "hearing_date", "status")
    lag_days = F.floor(
        (F.unix_micros(F.col("created_at")) - F.unix_micros(F.col("hearing_date"))) / F.lit(86_400_000_000)
    )
    v = v.withColumn("day", F.to_date("created_at")).withColumn("lag_days", lag_days)
    return v.groupBy("state", "source", "day").agg(
        F.count(F.lit(1)).alias("added"),
        F.count_if(F.col("status") == "completed").cast("long").alias("completed"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY lag_days)").alias("_median"),
    ).select("state", "source", "day", "added", "completed", F.col("_median").cast("int").alias("median_lag_days"))


def hearings_per_month(videos: DataFrame) -> DataFrame:
    v = distinct_videos(videos.filter(F.col("hearing_date").isNotNull()), "state", "source", "hearing_date", "status")
    st = F.col("status")
    return v.groupBy("state", "source", F.trunc(F.to_date("hearing_date"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("hearings"),
        F.count_if(st == "completed").cast("long").alias("completed"),
        F.count_if(st == "failed").cast("long").alias("failed"),
        F.count_if(st == "permanent_failure").cast("long").alias("permanent"),
        F.count_if(~F.coalesce(st.isin("completed", "failed", "permanent_failure"), F.lit(False))).cast("long")
        .alias("open"),
    )


def failure_breakdown(failures: DataFrame, videos: DataFrame) -> DataFrame:
    """Per lane, context and retry class: error rows, distinct videos hit, first and last time."""
    lanes = distinct_videos(videos, "state", "source").withColumnRenamed("id", "video_id")
    f = failure_classify(failures).join(lanes, "video_id", "left")
    return f.groupBy("state", "source", "context", "retryable").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("video_id").alias("videos"),
        F.min("occurred_at").alias("first_at"),
        F.max("occurred_at").alias("last_at"),
    )


def approx_top_errors(failures: DataFrame, share: float = 0.01) -> DataFrame:
    """Messages holding at least `share` of all errors, with their counts.

    Counting is a plain aggregation with map-side partial counts; only the distinct
    first lines travel, never whole groups, and the threshold keeps at most 1/share rows.
    """
    rows = failures.filter(F.col("message").isNotNull()).select(first_line(F.col("message")).alias("message"))
    counts = rows.groupBy("message").agg(F.count(F.lit(1)).alias("est_count"))
    n = rows.agg(F.count(F.lit(1))).scalar()
    return counts.withColumn("n", n).filter(F.col("est_count") >= F.col("n") * F.lit(share)).select(
        "message", "est_count", "n"
    )


# Reference SQL (DuckDB dialect) over the stored tables, used by the tests to check these reports.
WORK_QUEUE_SQL = """
SELECT * FROM (
  SELECT state, source,
         CAST(row_number() OVER (PARTITION BY state, source ORDER BY hearing_date ASC NULLS LAST, id) AS INT) AS rank,
         id, status, retry_count, hearing_date
  FROM (SELECT DISTINCT * FROM videos)
  WHERE NOT coalesce(status IN ('completed', 'permanent_failure'), false) AND retry_count < 5
) WHERE rank <= 1000
"""

ABANDONED_VIDEOS_SQL = """
SELECT state, source,
       CAST(row_number() OVER (PARTITION BY state, source ORDER BY hearing_date DESC NULLS FIRST, id) AS INT) AS rank,
       id, title, slug, retry_count, last_error, hearing_date
FROM (SELECT DISTINCT * FROM videos) WHERE status = 'failed' AND retry_count >= 5
"""

LANE_BACKLOG_SQL = """
WITH v AS (SELECT DISTINCT * FROM videos),
e AS (SELECT *, NOT coalesce(status IN ('completed', 'permanent_failure'), false) AND coalesce(retry_count < 5, false)
                AS ok FROM v)
SELECT state, source,
       count(*) FILTER (WHERE ok) AS eligible,
       count(*) FILTER (WHERE status IN ('downloading', 'downloaded', 'transcribing')) AS in_flight,
       count(*) FILTER (WHERE status = 'completed') AS completed,
       count(*) FILTER (WHERE status = 'pending') AS pending,
       count(*) FILTER (WHERE status = 'permanent_failure') AS permanent,
       count(*) FILTER (WHERE status = 'failed' AND retry_count >= 5) AS abandoned,
       count(*) FILTER (WHERE NOT coalesce(status IN ('pending', 'downloading', 'downloaded', 'transcribing',
                                                      'completed', 'failed', 'permanent_failure'), false)) AS other_status,
       min(hearing_date) FILTER (WHERE ok) AS oldest_eligible
FROM e GROUP BY state, source
"""

LANE_STATUS_COUNTS_SQL = """
SELECT state, source, status, count(*) AS videos,
       count(*) FILTER (WHERE s3_key IS NOT NULL AND s3_key <> '') AS with_key,
       max(retry_count) AS max_retry, max(updated_at) AS last_update
FROM (SELECT DISTINCT * FROM videos) GROUP BY state, source, status
"""

RETRY_HISTOGRAM_SQL = """
SELECT state, source, status, retry_count, count(*) AS videos FROM (SELECT DISTINCT * FROM videos) GROUP BY ALL
"""

HEARINGS_PER_MONTH_SQL = """
SELECT state, source, CAST(date_trunc('month', CAST(hearing_date AS DATE)) AS DATE) AS month, count(*) AS hearings,
       count(*) FILTER (WHERE status = 'completed') AS completed, count(*) FILTER (WHERE status = 'failed') AS failed,
       count(*) FILTER (WHERE status = 'permanent_failure') AS permanent,
       count(*) FILTER (WHERE NOT coalesce(status IN ('completed', 'failed', 'permanent_failure'), false)) AS open
FROM (SELECT DISTINCT * FROM videos) WHERE hearing_date IS NOT NULL GROUP BY ALL
"""

QUEUE_AGE_SQL = """
SELECT state, source, count(*) AS eligible, min(hearing_date) AS oldest_hearing, min(updated_at) AS oldest_update,
       CAST(floor(max(epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(updated_at)) / 3600000000) AS BIGINT)
         AS max_idle_hours,
       count(*) FILTER (WHERE status IN ('downloading', 'transcribing')
                        AND epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(updated_at) > 36000000000)
         AS stale_in_flight
FROM (SELECT DISTINCT id, state, source, status, hearing_date, updated_at FROM videos
      WHERE NOT coalesce(status IN ('completed', 'permanent_failure'), false) AND retry_count < 5)
GROUP BY state, source
"""

ABANDONED_REPORT_SQL = rf"""
SELECT state, source, rank, left(id, 8) AS short_id, CAST(hearing_date AS DATE) AS hearing_day, retry_count AS retries,
       CASE WHEN length(title) > 50 THEN left(title, 47) || '...' ELSE title END AS title,
       CASE WHEN length(line) > 40 THEN left(line, 37) || '...' ELSE line END AS error,
       count(*) OVER (PARTITION BY state, source) AS total
FROM (SELECT *, regexp_replace(regexp_replace(coalesce(last_error, 'No error logged'), '[\r\n]+', ' ', 'g'),
                               '^{JS_SPACE}+|{JS_SPACE}+$', '', 'g') AS line
      FROM ({ABANDONED_VIDEOS_SQL}))
"""

TOP_ERROR_MESSAGES_SQL = rf"""
SELECT state, source, CAST(row_number() OVER (PARTITION BY state, source ORDER BY videos DESC, message) AS INT) AS rank, message, videos
FROM (SELECT state, source, regexp_replace(regexp_extract(last_error, '^[^\r\n]*'), '^{JS_SPACE}+|{JS_SPACE}+$', '', 'g') AS message,
             count(*) AS videos
      FROM (SELECT DISTINCT * FROM videos) WHERE status IN ('failed', 'permanent_failure') AND last_error IS NOT NULL GROUP BY ALL)
QUALIFY rank <= 10
"""

DAILY_INGEST_VOLUME_SQL = """
SELECT state, source, CAST(created_at AS DATE) AS day, count(*) AS added, count(*) FILTER (WHERE status = 'completed') AS completed,
       CAST(quantile_disc(floor((epoch_us(created_at) - epoch_us(hearing_date)) / 86400000000), 0.5) AS INT) AS median_lag_days
FROM (SELECT DISTINCT * FROM videos) WHERE created_at IS NOT NULL GROUP BY ALL
"""

FAILURE_BREAKDOWN_SQL = f"""
SELECT state, source, context, retryable, count(*) AS events, count(DISTINCT video_id) AS videos,
       min(occurred_at) AS first_at, max(occurred_at) AS last_at
FROM ({CLASSIFIED_ERRORS_SQL}) LEFT JOIN (SELECT DISTINCT id, state, source FROM videos) ON video_id = id
GROUP BY ALL
"""

APPROX_TOP_ERRORS_SQL = r"""
SELECT message, est_count, CAST(sum(est_count) OVER () AS BIGINT) AS n
FROM (SELECT regexp_extract(message, '^[^\r\n]*') AS message, count(*) AS est_count FROM failure_events WHERE message IS NOT NULL GROUP BY ALL)
QUALIFY est_count >= 0.01 * n
"""
