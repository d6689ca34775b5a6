"""The catalog's change feed: bringing an export up to date, and how long videos stay in each status."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketflow import schemas
from docketflow.operators.lifecycle import STUCK_MESSAGE
from docketflow.sources.tables import distinct_videos


def catalog_sync(videos: DataFrame, changes: DataFrame) -> DataFrame:
    """The catalog rows of videos that changed after their row was last updated, as the feed has them.

    Status and error come from the latest change, the retry count from the latest one that has it. Changes to a status
    outside the lifecycle are ignored. Every row of a changed id is returned, for `catalog.apply_changes`.
    """
    changes = changes.dropDuplicates(["seq"]).withColumn("status", F.lower("status"))
    changes = changes.filter(F.col("status").isin(schemas.VIDEO_STATUSES)).withColumnRenamed("video_id", "id")
    known = distinct_videos(videos, "updated_at").withColumnRenamed("updated_at", "_last")
    newer = changes.join(known, "id").filter(F.col("_last").isNull() | (F.col("changed_at") > F.col("_last")))
    latest = newer.groupBy("id", "_last").agg(
        F.max_by(F.struct("status", "last_error"), "seq").alias("_new"),
        F.max_by("retry_count", F.when(F.col("retry_count").isNotNull(), F.col("seq"))).alias("_retries"),
        F.max("changed_at").alias("_at"),
    )
    rows = distinct_videos(videos.join(latest.select("id"), "id", "left_semi")).alias("v")
    joined = rows.join(latest.withColumnRenamed("id", "_id"), (F.col("id") == F.col("_id")) & F.col("updated_at").eqNullSafe(F.col("_last")), "left")
    new = {
        "status": F.coalesce("_new.status", "status"), "retry_count": F.coalesce("_retries", "retry_count"), "updated_at": F.coalesce("_at", "updated_at"),
        "last_error": F.when(F.col("_new").isNotNull(), F.col("_new.last_error")).otherwise(F.col("last_error")),
    }
    return joined.select(*[new.get(c, F.col(c)).alias(c) for c in schemas.VIDEO_COLUMNS])


def stage_durations(changes: DataFrame, videos: DataFrame, hours: int = 10) -> DataFrame:
    """Per lane and status: finished and open stays, their length, automatic resets and slow stays.

    Quantiles are exact: stays are first counted by their length in seconds, so only one row for each
    different length is put in order.
    """
    lane = ["state", "source", "status"]
    after = Window.partitionBy("video_id").orderBy("seq")
    micros = F.unix_micros(F.lead("changed_at").over(after)) - F.unix_micros("changed_at")
    stays = changes.dropDuplicates(["seq"]).select(
        "video_id", F.lower("status").alias("status"), F.greatest(F.floor(micros / 1_000_000), F.lit(0)).alias("seconds"),
        F.lead("seq").over(after).isNotNull().alias("finished"), (F.lead("last_error").over(after) == STUCK_MESSAGE).alias("reset"),
    ).withColumn("seconds", F.when(F.col("finished"), F.col("seconds")))
    stays = stays.join(distinct_videos(videos, "state", "source").withColumnRenamed("id", "video_id"), "video_id", "left")
    reset = F.coalesce("reset", F.lit(False))
    lengths = stays.groupBy(*lane, "seconds").agg(
        F.count_if("finished").alias("finished"), F.count_if(~F.col("finished")).alias("open_stays"),
        F.count_if(F.col("finished") & reset).alias("auto_reset"),
        F.count_if(F.col("finished") & ~reset & (F.col("seconds") > hours * 3600)).alias("slow"),
    )
    group = Window.partitionBy(*lane)
    upto = F.sum("finished").over(group.orderBy(F.asc_nulls_first("seconds")).rowsBetween(Window.unboundedPreceding, 0))
    ranked = lengths.withColumns({"_upto": upto, "_all": F.sum("finished").over(group)})
    return ranked.groupBy(*lane).agg(
        *[F.sum(c).alias(c) for c in ("finished", "open_stays")],
        F.min(F.when(2 * F.col("_upto") >= F.col("_all"), F.col("seconds"))).alias("p50"),
        F.min(F.when(10 * F.col("_upto") >= 9 * F.col("_all"), F.col("seconds"))).alias("p90"),
        F.max("seconds").alias("longest"), *[F.sum(c).alias(c) for c in ("auto_reset", "slow")],
    )


# Reference SQL (DuckDB dialect) over the stored tables, used by the tests to check these operators.
CATALOG_SYNC_SQL = """
WITH v AS (SELECT DISTINCT * FROM videos),
o AS (SELECT id, updated_at AS last, c.seq, lower(c.status) AS s, c.retry_count AS retries, c.last_error AS e, changed_at
      FROM v JOIN (SELECT DISTINCT * FROM status_changes) c ON c.video_id = v.id
      WHERE (updated_at IS NULL OR changed_at > updated_at) AND lower(c.status) IN
            ('pending', 'downloading', 'downloaded', 'transcribing', 'completed', 'failed', 'permanent_failure')),
n AS (SELECT id, last, s, e FROM o QUALIFY row_number() OVER (PARTITION BY id, last ORDER BY seq DESC) = 1),
r AS (SELECT id, last, arg_max(retries, seq) FILTER (WHERE retries IS NOT NULL) AS retries, max(changed_at) AS latest FROM o GROUP BY id, last)
SELECT v.id, state, source, external_id, slug, title, hearing_date, video_page_url, original_video_url, s3_key,
       coalesce(s, status) AS status, coalesce(retries, retry_count) AS retry_count,
       CASE WHEN n.id IS NULL THEN last_error ELSE e END AS last_error, created_at, coalesce(latest, updated_at) AS updated_at
FROM v LEFT JOIN n ON n.id = v.id AND n.last IS NOT DISTINCT FROM v.updated_at
       LEFT JOIN r ON r.id = v.id AND r.last IS NOT DISTINCT FROM v.updated_at
"""

STAGE_DURATIONS_SQL = f"""
WITH c AS (SELECT *, lead(seq) OVER w AS following, lead(last_error) OVER w AS e,
                  greatest((epoch_us(lead(changed_at) OVER w) - epoch_us(changed_at)) // 1000000, 0) AS s
           FROM (SELECT DISTINCT * FROM status_changes) WINDOW w AS (PARTITION BY video_id ORDER BY seq)),
t AS (SELECT state, source, lower(c.status) AS status, following IS NOT NULL AS done, coalesce(e = '{STUCK_MESSAGE}', false) AS reset,
             CASE WHEN following IS NOT NULL THEN s END AS s
      FROM c LEFT JOIN (SELECT DISTINCT id, state, source FROM videos) v ON v.id = c.video_id),
k AS (SELECT *, row_number() OVER w AS k, count(*) FILTER (WHERE done) OVER (PARTITION BY state, source, status) AS n
      FROM t WINDOW w AS (PARTITION BY state, source, status, done ORDER BY s))
SELECT state, source, status, count(*) FILTER (WHERE done) AS finished, count(*) FILTER (WHERE NOT done) AS open_stays,
       max(s) FILTER (WHERE done AND k = (n + 1) // 2) AS p50, max(s) FILTER (WHERE done AND k = (9 * n + 9) // 10) AS p90, max(s) AS longest,
       count(*) FILTER (WHERE done AND reset) AS auto_reset, count(*) FILTER (WHERE done AND NOT reset AND s > 36000) AS slow
FROM k GROUP BY state, source, status
"""
