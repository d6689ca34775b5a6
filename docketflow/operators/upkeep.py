"""Keeping the catalog and the stored media in line: repairs, unused objects and what retries achieve."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketflow import schemas
from docketflow.operators.discovery import house_videos
from docketflow.operators.media import OBJECT_KEYS_SQL, object_key, object_keys, stored_keys, transfer_validate, with_reachability
from docketflow.operators.publishing import TERM
from docketflow.sources.pages import archive_links
from docketflow.sources.tables import distinct_videos

FAILURE_CONTEXTS = ["Upload failed", "Transcription Step", "Pre-flight Check"]
_URL_PATH = r"^https?://[^/?#]*/([^?#]*)"


def with_media(rows: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Adds `media` to catalog rows: the key under which their media is stored, as stated or as their names lead to, else NULL."""
    stored = stored_keys(outcomes)
    found = (
        rows.withColumn("_expected", object_key(F.col("state"), F.col("source"), F.col("slug"), F.col("hearing_date")))
        .join(stored.select(F.col("key").alias("s3_key"), F.lit(True).alias("_as_stated")), "s3_key", "left")
        .join(stored.select(F.col("key").alias("_expected"), F.lit(True).alias("_as_expected")), "_expected", "left")
    )
    media = F.when(F.col("_as_stated"), F.col("s3_key")).when(F.col("_as_expected"), F.col("_expected"))
    return found.withColumn("media", media).drop("_expected", "_as_stated", "_as_expected")


def catalog_repair(videos: DataFrame, transcripts: DataFrame, outcomes: DataFrame, as_of: str) -> DataFrame:
    """The repaired catalog rows of videos whose stored media or transcript is not what their row says.

    Adds `repair`, `status_before` and `s3_key_before`. Finished videos without a transcript are transcribed again
    if their media is stored ('retranscribe'); finished or downloaded videos whose media is gone are downloaded
    again ('redownload'); the others get the key under which their media is stored ('rekey').
    """
    rows = distinct_videos(videos.filter(F.col("status").isin("downloaded", "completed")))
    texts = transcripts.select(F.col("video_id").alias("id"), F.lit(True).alias("_text")).distinct()
    untold = (F.col("status") == "completed") & F.col("_text").isNull()
    repair = (
        F.when(untold & F.col("media").isNotNull(), F.lit("retranscribe"))
        .when(F.col("media").isNull() & (untold | (F.col("status") == "downloaded")), F.lit("redownload"))
        .when(F.col("media").isNotNull() & ~F.col("media").eqNullSafe(F.col("s3_key")), F.lit("rekey"))
    )
    found = with_media(rows, outcomes).join(texts, "id", "left").withColumn("repair", repair).filter(F.col("repair").isNotNull())
    status = F.when(F.col("repair") == "retranscribe", "downloaded").when(F.col("repair") == "redownload", "pending")
    new = {"status": F.coalesce(status, F.col("status")), "s3_key": F.col("media"), "updated_at": F.lit(as_of).cast("timestamp")}
    return found.select(
        *[new.get(c, F.col(c)).alias(c) for c in schemas.VIDEO_COLUMNS],
        "repair", F.col("status").alias("status_before"), F.col("s3_key").alias("s3_key_before"),
    )


def retranscription(videos: DataFrame, transcripts: DataFrame, outcomes: DataFrame, as_of: str,
                    min_per_minute: float = 1, max_retries: int = schemas.DEFAULT_MAX_RETRIES) -> DataFrame:
    """The changed catalog rows of finished videos none of whose transcripts is sound, with `words`, the most that one has.

    A transcript is sound if it has a word and, where the provider's reply gives the recording's length, at least
    `min_per_minute` words a minute. The videos go back to the transcription queue, or to the download queue if their media
    isn't stored. Each attempt counts as a retry, so a silent recording is given up in the end. Videos without any
    transcript are left to `catalog_repair`.
    """
    length = F.try_variant_get(F.try_parse_json("raw_json"), "$.metadata.duration", "variant")
    is_number = F.schema_of_variant(length).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    seconds = F.when(is_number, F.try_variant_get(length, "$", "double"))
    words = F.coalesce(F.regexp_count("text", F.lit(TERM)), F.lit(0)).cast("long")
    judged = transcripts.select(F.col("video_id").alias("id"), words.alias("words"), seconds.alias("seconds"))
    dense = F.coalesce(F.col("seconds") <= 0, F.lit(True)) | (F.col("words") * 60 >= F.col("seconds") * min_per_minute)
    unsound = judged.groupBy("id").agg(F.max("words").alias("words"), F.bool_or((F.col("words") > 0) & dense).alias("_sound"))
    due = distinct_videos(videos.filter((F.col("status") == "completed") & (F.col("retry_count") + 1 < max_retries)))
    found = with_media(due.join(unsound.filter("NOT _sound"), "id"), outcomes)
    new = {
        "status": F.when(F.col("media").isNotNull(), "downloaded").otherwise("pending"), "s3_key": F.col("media"),
        "retry_count": F.col("retry_count") + 1, "updated_at": F.lit(as_of).cast("timestamp"),
    }
    return found.select(*[new.get(c, F.col(c)).alias(c) for c in schemas.VIDEO_COLUMNS], "words")


def taken_down(videos: DataFrame, archive_pages: DataFrame, probes: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Catalog videos that an earlier archive page of their lane lists and its current one doesn't, with what became of them.

    Only pages that list a video count, so a failed or emptied page takes nothing down. Each video's and each lane's last
    page are aggregates; a lane's pages are never gathered.
    """
    lane = ["state", "source"]
    listed = house_videos(archive_links(archive_pages)).select(*lane, "external_id", F.struct("fetched_at", "snapshot_id").alias("page"))
    last = listed.groupBy(*lane, "external_id").agg(F.max("page").alias("last"))
    current = last.groupBy(*lane).agg(F.max("last").alias("current"))
    gone = last.join(current, lane).filter("last < current").select(*lane, "external_id", F.col("last.fetched_at").alias("last_seen_at"))
    columns = ["external_id", *lane, "slug", "hearing_date", "s3_key", "original_video_url", "video_page_url"]
    rows = distinct_videos(videos, *columns).join(gone, [*lane, "external_id"])
    fate = F.when(F.col("media").isNotNull(), "stored").when(~F.col("reachable"), "unreachable").otherwise("at_risk")
    return with_reachability(with_media(rows, outcomes), probes).select(
        "id", *lane, "external_id", "last_seen_at", F.col("media").alias("media_key"), "reachable", fate.alias("fate")
    )


def orphaned_media(videos: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Stored objects that no catalog row names, by key, by signed URL or by the key its names lead to."""
    valid = transfer_validate(outcomes).filter(F.col("verdict") == "valid")
    latest = valid.groupBy("key").agg(F.max(F.struct("finished_at", "bytes", "video_id")).alias("t"))
    path = F.when(F.col("s3_key").rlike(_URL_PATH), F.regexp_extract("s3_key", _URL_PATH, 1))
    used = (
        videos.select(F.explode(F.array("s3_key", path)).alias("key")).unionByName(object_keys(videos).select("key"))
        .filter(F.col("key").isNotNull())
    )
    known = videos.select(F.col("id").alias("video_id"), F.lit(True).alias("_known")).distinct()
    unused = latest.join(used, "key", "left_anti").select(
        "key", "t.bytes", F.col("t.finished_at").alias("stored_at"), "t.video_id"
    )
    return unused.join(known, "video_id", "left").select(
        "key", "bytes", "stored_at", "video_id", F.coalesce("_known", F.lit(False)).alias("in_catalog")
    )


def retry_outcomes(changes: DataFrame, max_retries: int = schemas.DEFAULT_MAX_RETRIES) -> DataFrame:
    """Per context of a video's first failure, how many videos failed again, completed or were given up.

    Only least and greatest values per video are needed, so copies of a change have no effect and a video
    with any number of changes is reduced before the shuffle.
    """
    status, seq = F.col("status"), F.col("seq")
    failed = F.when(status == "failed", seq)
    videos = changes.groupBy("video_id").agg(
        F.min(failed).alias("first"),
        F.min_by(F.struct("last_error"), failed).alias("cause"),
        F.max(F.when(status.isin("failed", "permanent_failure"), seq)).alias("last_failure"),
        F.max(F.when(status == "completed", seq)).alias("last_success"),
        F.max_by(F.struct("status", "retry_count"), seq).alias("end"),
    ).filter(F.col("first").isNotNull())
    places = {c: F.nullif(F.instr("cause.last_error", c), F.lit(0)) for c in FAILURE_CONTEXTS}
    context = F.lit("other")
    for name, place in places.items():
        context = F.when(place == F.least(*places.values()), F.lit(name)).otherwise(context)
    again, done = F.col("last_failure") > F.col("first"), F.col("last_success") > F.col("first")
    return videos.groupBy(context.alias("context")).agg(
        F.count(F.lit(1)).alias("videos"),
        F.count_if(again).alias("failed_again"),
        F.count_if(done).alias("completed"),
        F.count_if(again & done).alias("completed_after_repeat"),
        F.count_if((F.col("end.status") == "failed") & (F.col("end.retry_count") >= max_retries)).alias("abandoned"),
    )


VALID_TRANSFERS_SQL = """
SELECT * FROM transfer_outcomes
WHERE NOT timed_out AND bytes >= 5242880 AND coalesce(exit_code, 0) = 0 AND coalesce(status_code, 200) BETWEEN 200 AND 299
"""

CATALOG_REPAIR_SQL = f"""
WITH stored AS (SELECT DISTINCT key FROM ({VALID_TRANSFERS_SQL})),
keys AS ({OBJECT_KEYS_SQL}),
rows AS (
  SELECT v.id, v.status, v.s3_key,
         CASE WHEN v.s3_key IN (FROM stored) THEN v.s3_key WHEN k.key IN (FROM stored) THEN k.key END AS media,
         v.id IN (SELECT video_id FROM transcripts) AS told
  FROM (SELECT DISTINCT * FROM videos) v LEFT JOIN keys k ON k.id = v.id
  WHERE v.status IN ('downloaded', 'completed')),
judged AS (
  SELECT *, CASE WHEN status = 'completed' AND NOT told AND media IS NOT NULL THEN 'retranscribe'
                 WHEN media IS NULL AND (status = 'downloaded' OR NOT told) THEN 'redownload'
                 WHEN media IS NOT NULL AND media IS DISTINCT FROM s3_key THEN 'rekey' END AS repair
  FROM rows)
SELECT id, repair, status AS status_before,
       CASE repair WHEN 'retranscribe' THEN 'downloaded' WHEN 'redownload' THEN 'pending' ELSE status END AS status_after,
       s3_key AS s3_key_before, media AS s3_key_after
FROM judged WHERE repair IS NOT NULL
"""

RETRANSCRIPTION_SQL = f"""
WITH stored AS (SELECT DISTINCT key FROM ({VALID_TRANSFERS_SQL})),
judged AS (
  SELECT video_id, coalesce(len(regexp_extract_all(text, '{TERM}')), 0) AS words,
         CASE WHEN json_type(raw_json, '$.metadata.duration') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              THEN CAST(raw_json ->> '$.metadata.duration' AS DOUBLE) END AS seconds
  FROM transcripts),
unsound AS (
  SELECT video_id, max(words) AS words FROM judged GROUP BY video_id
  HAVING NOT bool_or(words > 0 AND (seconds IS NULL OR seconds <= 0 OR words / (seconds / 60) >= 1)))
SELECT v.id, u.words, CASE WHEN media IS NULL THEN 'pending' ELSE 'downloaded' END AS status_after, media AS s3_key_after,
       v.retry_count + 1 AS retry_after
FROM (SELECT DISTINCT * FROM videos) v JOIN unsound u ON u.video_id = v.id LEFT JOIN ({OBJECT_KEYS_SQL}) k ON k.id = v.id,
LATERAL (SELECT CASE WHEN v.s3_key IN (FROM stored) THEN v.s3_key WHEN k.key IN (FROM stored) THEN k.key END AS media)
WHERE v.status = 'completed' AND v.retry_count + 1 < 5
"""

ORPHANED_MEDIA_SQL = f"""
WITH used AS (SELECT s3_key AS key FROM videos WHERE s3_key IS NOT NULL
         UNION SELECT key FROM ({OBJECT_KEYS_SQL}) WHERE key IS NOT NULL
         UNION SELECT regexp_extract(s3_key, '^https?://[^/?#]*/([^?#]*)', 1) FROM videos
               WHERE regexp_matches(s3_key, '^https?://[^/?#]*/'))
SELECT key, bytes, finished_at AS stored_at, video_id, video_id IN (SELECT id FROM videos) AS in_catalog
FROM ({VALID_TRANSFERS_SQL}) WHERE key NOT IN (FROM used)
QUALIFY row_number() OVER (PARTITION BY key ORDER BY finished_at DESC, bytes DESC, video_id DESC) = 1
"""

RETRY_OUTCOMES_SQL = """
WITH changes AS (SELECT DISTINCT * FROM status_changes),
firsts AS (SELECT video_id, seq AS first, coalesce(last_error, '') AS e FROM changes WHERE status = 'failed'
           QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY seq) = 1),
contexts AS (
  SELECT video_id, first, coalesce((
    SELECT arg_min(c, instr(e, c)) FROM (VALUES ('Upload failed'), ('Transcription Step'), ('Pre-flight Check')) t(c)
    WHERE instr(e, c) > 0), 'other') AS context
  FROM firsts),
per_video AS (
  SELECT f.video_id, f.context,
         bool_or(c.seq > f.first AND c.status IN ('failed', 'permanent_failure')) AS again,
         bool_or(c.seq > f.first AND c.status = 'completed') AS done,
         arg_max(c.status = 'failed' AND coalesce(c.retry_count, 0) >= 5, c.seq) AS abandoned
  FROM contexts f JOIN changes c USING (video_id) GROUP BY ALL)
SELECT context, count(*) AS videos, count_if(again) AS failed_again, count_if(done) AS completed,
       count_if(again AND done) AS completed_after_repeat, count_if(abandoned) AS abandoned
FROM per_video GROUP BY context
"""
