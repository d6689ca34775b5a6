"""Media: download routing, source pre-flight, object keys, stored objects and transfers.

Copies themselves run in Python workers (`land_media`) with a caller-supplied
opener; everything that decides what to copy, and judges what came back, is
plain DataFrame work.
"""

from __future__ import annotations

import contextlib
import os
import posixpath
import time
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow.functions.errors import MIN_MEDIA_BYTES, is_2xx, transfer_message, transfer_verdict
from docketflow.session import qualified
from docketflow.sources.storage import list_files, resolve
from docketflow.sources.tables import distinct_videos

REUSABLE_STATUSES = ["downloaded", "transcribing", "completed"]
MEDIA_STATUSES = ["downloaded", "transcribing", "completed"]


def download_routing(queue: DataFrame, videos: DataFrame, max_retries: int = 5) -> DataFrame:
    """Route queued ids: missing, claim (pending or failed with retries left), reuse (stored media), else skip."""
    cat = distinct_videos(videos, "state", "status", "retry_count", "s3_key").withColumnRenamed("state", "_state")
    j = queue.select("id", "state", "source").join(cat, "id", "left")
    has_key = F.coalesce(F.col("s3_key") != "", F.lit(False))
    route = (
        F.when(F.col("status").isNull() & F.col("_state").isNull(), F.lit("missing"))
        .when(F.col("status").isin("pending", "failed") & F.coalesce(F.col("retry_count") < max_retries, F.lit(False)),
              F.lit("claim"))
        .when(has_key & F.col("status").isin(REUSABLE_STATUSES), F.lit("reuse"))
        .otherwise(F.lit("skip"))
    )
    return j.select(
        "id", "state", "source", route.alias("route"),
        F.when(route == "reuse", F.col("s3_key")).alias("reuse_key"),
    )


def latest_probes(probes: DataFrame) -> DataFrame:
    """Per url, its latest probe; on equal times a failed probe wins, then the greater error text."""
    order = F.struct(
        F.col("probed_at"), (~is_2xx(F.col("status_code"))).alias("bad"), F.col("error"),
        F.col("status_code").alias("code"),
    )
    return probes.groupBy("url").agg(F.max(order).alias("p")).select(
        "url", F.col("p.code").alias("status_code"), F.col("p.error").alias("error")
    )


def source_url() -> Column:
    return F.coalesce(F.when(F.col("original_video_url") != "", F.col("original_video_url")), F.col("video_page_url"))


def with_reachability(rows: DataFrame, probes: DataFrame) -> DataFrame:
    """Adds each row's source `url` and what its latest probe found: status_code, error and `reachable` (NULL: never probed)."""
    probed = latest_probes(probes).withColumn("_probed", F.lit(True))
    reachable = F.when(F.col("_probed").isNotNull(), is_2xx(F.col("status_code")))
    return rows.withColumn("url", source_url()).join(probed, "url", "left").withColumn("reachable", reachable).drop("_probed")


def source_preflight(claims: DataFrame, videos: DataFrame, probes: DataFrame) -> DataFrame:
    """Reachability of each claimed video's source from its latest probe; unreachable gives an error text."""
    cat = distinct_videos(videos, "slug", "original_video_url", "video_page_url")
    j = with_reachability(claims.select("id").join(cat, "id"), probes)
    why = F.coalesce(
        F.col("error"), F.concat(F.lit("Pre-flight check failed: Source returned "),
                                 F.coalesce(F.col("status_code").cast("string"), F.lit("null")))
    )
    error = F.when(
        F.col("reachable") == F.lit(False),
        F.concat(F.lit("["), F.coalesce(F.col("slug"), F.lit("")), F.lit("] Pre-flight check failed. URL unreachable: "), why),
    )
    return j.select("id", "url", "reachable", "status_code", error.alias("error"))


def object_key(state: Column, source: Column, slug: Column, hearing_date: Column) -> Column:
    """videos/{state}/{source}/{yyyy}/{MM}/{slug}.mp4 from the UTC hearing date."""
    return F.concat(
        F.lit("videos/"), state, F.lit("/"), source, F.lit("/"), F.date_format(hearing_date, "yyyy"), F.lit("/"),
        F.date_format(hearing_date, "MM"), F.lit("/"), slug, F.lit(".mp4"),
    )


def object_keys(videos: DataFrame) -> DataFrame:
    cat = distinct_videos(
        videos.filter(F.col("hearing_date").isNotNull() & F.col("slug").isNotNull()),
        "state", "source", "slug", "hearing_date",
    )
    return cat.select("id", object_key(F.col("state"), F.col("source"), F.col("slug"), F.col("hearing_date")).alias("key"))


def transfer_validate(outcomes: DataFrame) -> DataFrame:
    """Adds `verdict` and `message` to every transfer outcome row."""
    verdict = transfer_verdict(F.col("bytes"), F.col("exit_code"), F.col("timed_out"), F.col("status_code"))
    v = outcomes.withColumn("verdict", verdict)
    return v.withColumn(
        "message", transfer_message(F.col("verdict"), F.col("bytes"), F.col("exit_code"), F.col("timed_out"), F.col("error"))
    )


def stored_keys(outcomes: DataFrame) -> DataFrame:
    """Keys with at least one valid transfer."""
    return transfer_validate(outcomes).filter(F.col("verdict") == "valid").select("key").distinct()


def pending_transfers(preflight: DataFrame, videos: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Reachable claimed videos with their key, marked stored when a valid transfer exists for it."""
    reach = preflight.filter(F.col("reachable") == F.lit(True)).select("id")
    keyed = reach.join(object_keys(videos), "id")
    stored = stored_keys(outcomes).withColumn("stored", F.lit(True))
    return keyed.join(stored, "key", "left").select(
        "id", "key", F.coalesce(F.col("stored"), F.lit(False)).alias("stored")
    )


def latest_transfer(outcomes: DataFrame) -> DataFrame:
    """Per video, its latest transfer by finished_at; on ties a non-valid verdict wins, then the greater message."""
    v = transfer_validate(outcomes)
    order = F.struct(F.col("finished_at"), (F.col("verdict") != "valid").alias("bad"), F.col("message"))
    return v.groupBy("video_id").agg(
        F.max_by(F.struct("key", "verdict", "message", "finished_at", "status_code"), order).alias("t")
    ).select("video_id", "t.key", "t.verdict", "t.message", "t.finished_at", "t.status_code")


def missing_media(videos: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Videos that claim stored media whose object is missing: no_key, signed_url or not_stored."""
    cat = distinct_videos(videos.filter(F.col("status").isin(MEDIA_STATUSES)), "state", "source", "status", "s3_key")
    stored = stored_keys(outcomes).withColumnRenamed("key", "s3_key").withColumn("_stored", F.lit(True))
    j = cat.join(stored, "s3_key", "left")
    reason = (
        F.when(F.col("s3_key").isNull() | (F.col("s3_key") == ""), F.lit("no_key"))
        .when(F.col("s3_key").startswith("http"), F.lit("signed_url"))
        .when(F.col("_stored").isNull(), F.lit("not_stored"))
    )
    return j.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        "id", "state", "source", "status", "s3_key", "reason"
    )


def object_key_audit(videos: DataFrame) -> DataFrame:
    cat = distinct_videos(
        videos.filter(F.col("s3_key").isNotNull() & (F.col("s3_key") != "")),
        "state", "source", "slug", "hearing_date", "s3_key",
    )
    expected = F.when(
        F.col("hearing_date").isNotNull() & F.col("slug").isNotNull(),
        object_key(F.col("state"), F.col("source"), F.col("slug"), F.col("hearing_date")),
    )
    c = cat.withColumn("expected_key", expected)
    verdict = (
        F.when(F.col("s3_key") == F.col("expected_key"), F.lit("match"))
        .when(F.col("s3_key").startswith("http://") | F.col("s3_key").startswith("https://"), F.lit("signed_url"))
        .when(F.col("expected_key").isNull(), F.lit("no_expected"))
        .otherwise(F.lit("mismatch"))
    )
    return c.select("id", "s3_key", "expected_key", verdict.alias("verdict"))


_KEY_PARTS = r"^videos/([^/]*)/([^/]*)/([0-9]{4})/([0-9]{2})/"


def storage_usage(outcomes: DataFrame) -> DataFrame:
    """Bytes of the latest valid object per key, per lane and month parsed from the key."""
    valid = transfer_validate(outcomes).filter(F.col("verdict") == "valid")
    latest = valid.groupBy("key").agg(F.max_by("bytes", F.struct("finished_at", "bytes")).alias("bytes"))
    shaped = latest.filter(F.col("key").rlike(_KEY_PARTS)).select(
        F.regexp_extract("key", _KEY_PARTS, 1).alias("state"),
        F.regexp_extract("key", _KEY_PARTS, 2).alias("source"),
        F.try_to_date(
            F.concat(F.regexp_extract("key", _KEY_PARTS, 3), F.lit("-"), F.regexp_extract("key", _KEY_PARTS, 4), F.lit("-01"))
        ).alias("month"),
        "bytes",
    ).filter(F.col("month").isNotNull())
    return shaped.groupBy("state", "source", "month").agg(
        F.count(F.lit(1)).alias("objects"), F.sum("bytes").cast("long").alias("total_bytes")
    )


def transfer_failure_rate(outcomes: DataFrame, videos: DataFrame) -> DataFrame:
    lanes = distinct_videos(videos, "state", "source").withColumnRenamed("id", "video_id")
    v = transfer_validate(outcomes).join(lanes, "video_id")
    counts = [F.count_if(F.col("verdict") == k).cast("long").alias(k)
              for k in ["valid", "no_data", "bad_exit", "too_small", "upload_failed"]]
    agg = v.groupBy("state", "source", F.to_date("finished_at").alias("day")).agg(
        F.count(F.lit(1)).alias("attempts"), *counts
    )
    pct = F.round((F.col("attempts") - F.col("valid")).cast("decimal(20,0)") * 100 / F.col("attempts").cast("decimal(20,0)"), 1)
    return agg.withColumn("failure_pct", pct.cast("decimal(5,1)"))


def object_inventory(spark: SparkSession, root: str,
                     key_of_path: Callable[[Column], Column] | None = None) -> DataFrame:
    """Non-empty files under `root` at any depth as (key, length); file contents are never read.

    `key_of_path` maps a relative path to its key for stores whose layout differs from
    their keys (identity by default).
    """
    path = F.col("path")
    key = path if key_of_path is None else key_of_path(path)
    return list_files(spark, root).filter(F.col("length") > 0).select(key.alias("key"), "length")


# ---- copying media ---------------------------------------------------------------------------------

def _publish(fs: pafs.FileSystem, tmp: str, target: str) -> None:
    """Give the finished temporary file its object name, never replacing an existing object.

    On a file tree a hard link fails when the name exists (a retried task already landed it); other stores
    are asked first. The temporary name, made by this copy, is removed either way.
    """
    if isinstance(fs, pafs.LocalFileSystem):
        try:
            os.link(tmp, target)
        except FileExistsError:
            pass
    elif fs.get_file_info(target).type == pafs.FileType.NotFound:
        return fs.move(tmp, target)
    fs.delete_file(tmp)


# An opener maps a claim row (id, url, key and any extra columns) to an iterator of byte chunks,
# raising on failure. A failure may carry `status_code`, `exit_code` and `timed_out` attributes.
Opener = Callable[[dict], Iterator[bytes]]

LANDING_SCHEMA = (
    "video_id string, key string, bytes bigint, exit_code int, timed_out boolean, status_code int, "
    "error string, finished_at timestamp"
)


def land_media(claims: DataFrame, root: str, make_opener: Callable[[], Opener], partitions: int | None = None,
               min_bytes: int = MIN_MEDIA_BYTES) -> DataFrame:
    """Copy each claimed source (id, url, key, ...) into `root/key` and emit one outcome row per transfer.

    `root` is any location that Spark takes too. A source whose object is already stored is not read.

    Runs in Python workers, one opener per partition; the partition count caps the
    load on remote sources. Bytes go to a temporary name and are renamed on success,
    so a retried task never leaves a partial object and an existing object is never
    replaced; undersized or failed copies (temporary files of this copy) are removed. Callers must write the outcome rows once, since recomputing this plan
    would copy again.
    """
    root = qualified(claims.sparkSession, root)

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opener = make_opener()
        for batch in batches:
            rows = batch.to_pylist()
            out = []
            for r in rows:
                fs, target = resolve(f"{root.rstrip('/')}/{r['key']}")
                tmp = f"{target}.part-{uuid.uuid4().hex}"
                got, code, exit_code, err, timed_out = 0, None, 0, None, False
                try:
                    stored = fs.get_file_info(target)
                    if stored.type == pafs.FileType.File and stored.size >= min_bytes:
                        got = stored.size  # already landed: nothing to copy
                    else:
                        fs.create_dir(posixpath.dirname(target), recursive=True)
                        with fs.open_output_stream(tmp, compression=None) as fh:
                            for chunk in opener(r):
                                fh.write(chunk)
                                got += len(chunk)
                        if got >= min_bytes:
                            _publish(fs, tmp, target)
                        else:
                            fs.delete_file(tmp)
                except Exception as exc:
                    code = getattr(exc, "status_code", None)
                    exit_code = getattr(exc, "exit_code", 1)
                    timed_out = bool(getattr(exc, "timed_out", False))
                    err = f"[Upload Failed] {exc}"
                    with contextlib.suppress(OSError):  # there may be no such file, or no such name
                        fs.delete_file(tmp)
                out.append({
                    "video_id": r["id"], "key": r["key"], "bytes": got if got or err is None else None,
                    "exit_code": exit_code, "timed_out": timed_out, "status_code": code, "error": err,
                    "finished_at": int(time.time() * 1_000_000),
                })
            table = pa.Table.from_pylist(out, schema=pa.schema([
                ("video_id", pa.string()), ("key", pa.string()), ("bytes", pa.int64()), ("exit_code", pa.int32()),
                ("timed_out", pa.bool_()), ("status_code", pa.int32()), ("error", pa.string()),
                ("finished_at", pa.timestamp("us", tz="UTC")),
            ]))
            yield from table.to_batches()

    src = claims
    if partitions:
        src = src.repartition(partitions, "id")
    return src.mapInArrow(copy_partition, LANDING_SCHEMA)


# Reference SQL (DuckDB dialect) over the stored tables, used by the tests to check these operators.
OBJECT_KEYS_SQL = """
SELECT id, 'videos/' || state || '/' || source || '/' || strftime(hearing_date, '%Y') || '/'
       || strftime(hearing_date, '%m') || '/' || slug || '.mp4' AS key
FROM (SELECT DISTINCT * FROM videos) WHERE hearing_date IS NOT NULL AND slug IS NOT NULL
"""

JUDGED_TRANSFERS_SQL = """
SELECT *, CASE WHEN coalesce(timed_out, false) OR bytes IS NULL OR bytes = 0 THEN 'no_data'
               WHEN exit_code IS NOT NULL AND exit_code <> 0 THEN 'bad_exit'
               WHEN bytes < 5242880 THEN 'too_small'
               WHEN status_code IS NOT NULL AND NOT (status_code BETWEEN 200 AND 299) THEN 'upload_failed'
               ELSE 'valid' END AS verdict
FROM transfer_outcomes
"""

TRANSFER_VALIDATE_SQL = f"""
SELECT video_id, key, finished_at, verdict,
       CASE verdict
         WHEN 'no_data' THEN CASE WHEN coalesce(timed_out, false) THEN 'Stream timeout'
                                  WHEN exit_code IS NOT NULL AND exit_code <> 0
                                  THEN 'Process exited early (code ' || exit_code || ')'
                                  ELSE 'Process exited without sending data' END
         WHEN 'bad_exit' THEN 'downloader failed (code ' || exit_code || '): ' || coalesce(error, '')
         WHEN 'too_small' THEN 'Stream finished but file too small ('
                               || printf('%.2f', round(CAST(bytes AS DECIMAL(20, 0)) / 1048576, 2))
                               || ' MB). Likely a 403 or error page.'
         WHEN 'upload_failed' THEN '[Upload Failed] ' || coalesce(error, '')
       END AS message
FROM ({JUDGED_TRANSFERS_SQL})
"""

MISSING_MEDIA_SQL = f"""
SELECT * FROM (
  SELECT DISTINCT id, state, source, status, s3_key,
         CASE WHEN coalesce(s3_key, '') = '' THEN 'no_key' WHEN s3_key LIKE 'http%' THEN 'signed_url'
              WHEN s3_key NOT IN (SELECT key FROM ({JUDGED_TRANSFERS_SQL}) WHERE verdict = 'valid') THEN 'not_stored' END AS reason
  FROM videos WHERE status IN ('downloaded', 'transcribing', 'completed'))
WHERE reason IS NOT NULL
"""

OBJECT_KEY_AUDIT_SQL = f"""
SELECT v.id, s3_key, k.key AS expected_key,
       CASE WHEN s3_key = k.key THEN 'match' WHEN regexp_matches(s3_key, '^https?://') THEN 'signed_url'
            WHEN k.key IS NULL THEN 'no_expected' ELSE 'mismatch' END AS verdict
FROM (SELECT DISTINCT * FROM videos) v LEFT JOIN ({OBJECT_KEYS_SQL}) k ON v.id = k.id
WHERE s3_key <> ''
"""

STORAGE_USAGE_SQL = f"""
WITH latest AS (
  SELECT key, bytes, string_split(key, '/') AS part FROM ({JUDGED_TRANSFERS_SQL}) WHERE verdict = 'valid'
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY finished_at DESC, bytes DESC) = 1)
SELECT part[2] AS state, part[3] AS source, TRY_CAST(part[4] || '-' || part[5] || '-01' AS DATE) AS month,
       count(*) AS objects, CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM latest WHERE regexp_matches(key, '^videos/[^/]*/[^/]*/[0-9][0-9][0-9][0-9]/[0-9][0-9]/') AND month IS NOT NULL GROUP BY ALL
"""

TRANSFER_FAILURE_RATE_SQL = f"""
SELECT state, source, CAST(finished_at AS DATE) AS day, count(*) AS attempts,
       count(*) FILTER (WHERE verdict = 'valid') AS valid, count(*) FILTER (WHERE verdict = 'no_data') AS no_data,
       count(*) FILTER (WHERE verdict = 'bad_exit') AS bad_exit, count(*) FILTER (WHERE verdict = 'too_small') AS too_small,
       count(*) FILTER (WHERE verdict = 'upload_failed') AS upload_failed,
       floor((2000 * count(*) FILTER (WHERE verdict <> 'valid') + count(*)) / (2 * count(*))) / 10 AS failure_pct
FROM ({JUDGED_TRANSFERS_SQL}) JOIN (SELECT DISTINCT id, state, source FROM videos) ON video_id = id
GROUP BY ALL
"""
