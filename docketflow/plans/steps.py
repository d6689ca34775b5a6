"""The download and transcription steps over a work queue, and the queue processing that chains them.

Each step turns its decisions into status-change requests and folds them into the
queued catalog rows with the lifecycle operator, so every change obeys the same
guards. Steps carry only the queued rows, never the whole catalog. Claims are
applied and written first; results (copies, provider replies) are folded onto the
written claims, so a stop between the two leaves rows that stuck-row recovery
releases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketflow import schemas
from docketflow.functions.errors import error_code, is_retryable
from docketflow.operators import lifecycle as L
from docketflow.operators import media as M
from docketflow.operators import transcripts as X
from docketflow.sources.storage import written
from docketflow.sources.tables import distinct_videos

UPLOAD_CONTEXT = "Upload failed"
TRANSCRIBE_CONTEXT = "Transcription Step"
PREFLIGHT_CONTEXT = "Pre-flight Check"
PREFLIGHT_MESSAGE = "Valid presigned S3 URL is required."
UNKNOWN_PROVIDER = "unknown provider"


def _request(ids: DataFrame, seq: int, status: Column, allowed: list[str] | None, as_of: str,
             s3_key: Column | None = None, last_error: Column | None = None, increment: Column | None = None,
             max_retries: int = schemas.DEFAULT_MAX_RETRIES) -> DataFrame:
    """Normalised requests (see lifecycle.REQUEST_COLUMNS), one per row of `ids`."""
    allowed_col = F.array(*[F.lit(a) for a in allowed]) if allowed is not None else F.lit(None).cast("array<string>")
    return ids.select(
        "id", F.lit(seq).cast("long").alias("seq"), F.lit(None).cast("timestamp").alias("ev_time"),
        F.lit(seq).alias("ev_rank"), status.alias("status"), allowed_col.alias("allowed_statuses"),
        (s3_key if s3_key is not None else F.lit(None).cast("string")).alias("s3_key"),
        (last_error if last_error is not None else F.lit(None).cast("string")).alias("last_error"),
        (increment if increment is not None else F.lit(False)).alias("increment_retry"),
        F.lit(max_retries).alias("max_retries"),
        F.lit(as_of).cast("timestamp").alias("applied_at"),
    )


def _failure_request(rows: DataFrame, seq: int, context: str, as_of: str,
                     max_retries: int = schemas.DEFAULT_MAX_RETRIES) -> DataFrame:
    """A failure (columns id, code, message) as a request: retryable -> failed with a retry, else permanent."""
    retry = is_retryable(error_code(F.col("code"), None, F.col("message")), F.col("message"))
    with_retry = rows.withColumn("_retry", retry)
    return _request(
        with_retry, seq,
        F.when(F.col("_retry"), F.lit("failed")).otherwise(F.lit("permanent_failure")),
        schemas.ACTIVE_STATUSES, as_of,
        last_error=L.failure_message(F.lit(context), F.col("message")),
        increment=F.col("_retry"), max_retries=max_retries,
    )


def _after(catalog: DataFrame) -> DataFrame:
    return catalog.select(
        "id", F.col("status").alias("status_after"), F.col("retry_count").alias("retry_after"),
        F.col("s3_key").alias("s3_key_after"), F.col("last_error").alias("last_error_after"),
    )


def queued_rows(queue: DataFrame, videos: DataFrame) -> DataFrame:
    """The catalog rows of the queued videos, written: the only rows a step can change.

    Routes and claims both read them, so the catalog before a step is put together once.
    """
    return written(distinct_videos(videos.join(queue.select("id").distinct(), "id", "left_semi")), "queued-rows")


def download_claims(queue: DataFrame, videos: DataFrame, as_of: str,
                    max_retries: int = schemas.DEFAULT_MAX_RETRIES) -> tuple[DataFrame, DataFrame]:
    """Routes of the queue and its catalog rows with every 'claim' route set to downloading.

    Only queued rows are returned; `catalog.apply_changes` puts them back into the catalog.
    """
    rows = queued_rows(queue, videos)
    routes = M.download_routing(queue, rows, max_retries)
    claims = routes.filter(F.col("route") == "claim")
    claim_reqs = _request(claims, 1, F.lit("downloading"), ["pending", "failed"], as_of, max_retries=max_retries)
    claimed, _ = L.apply_requests(rows, claim_reqs)
    return routes, claimed


def download_results(routes: DataFrame, claimed: DataFrame, probes: DataFrame, outcomes: DataFrame,
                     as_of: str, max_retries: int = schemas.DEFAULT_MAX_RETRIES) -> tuple[DataFrame, DataFrame]:
    """Fold pre-flight, stored objects and transfer outcomes onto the claimed catalog.

    Returns (per-id outcome rows, next catalog).
    """
    claims = routes.filter(F.col("route") == "claim").select("id")
    pre = M.source_preflight(claims, claimed, probes)
    keys = M.object_keys(claimed)
    stored = M.stored_keys(outcomes).withColumn("_stored", F.lit(True))
    latest = M.latest_transfer(outcomes).select(
        F.col("video_id").alias("id"), F.col("key").alias("t_key"), "verdict", F.col("message").alias("t_message"),
        F.col("status_code").alias("t_code"),
    )
    d = (
        pre.join(keys, "id", "left").join(stored, "key", "left").join(latest, "id", "left")
        .withColumn(
            "decision",
            F.when(F.col("reachable") == F.lit(False), F.lit("preflight_failed"))
            .when(F.col("reachable").isNull(), F.lit("no_probe"))
            .when(F.col("_stored").isNotNull(), F.lit("stored"))
            .when(F.col("verdict") == "valid", F.lit("copied"))
            .when(F.col("verdict").isNotNull(), F.lit("copy_failed"))
            .otherwise(F.lit("no_transfer")),
        )
    )
    # Probes and transfers are judged once: requests and outcome rows all come from what is written here.
    d = written(d, "download-decisions")
    landed = d.filter(F.col("decision").isin("stored", "copied")).withColumn(
        "_key", F.when(F.col("decision") == "stored", F.col("key")).otherwise(F.col("t_key"))
    )
    land_reqs = _request(landed, 2, F.lit("downloaded"), ["downloading"], as_of, s3_key=F.col("_key"), max_retries=max_retries)
    failed = d.filter(F.col("decision").isin("preflight_failed", "copy_failed")).select(
        "id",
        F.when(F.col("decision") == "preflight_failed", F.col("status_code")).otherwise(F.col("t_code")).alias("code"),
        F.when(F.col("decision") == "preflight_failed", F.col("error")).otherwise(F.col("t_message")).alias("message"),
    )
    fail_reqs = _failure_request(failed, 2, UPLOAD_CONTEXT, as_of, max_retries)
    nxt, _ = L.apply_requests(claimed, land_reqs.unionByName(fail_reqs))
    after = _after(nxt)
    outcome = (
        F.when(F.col("route").isin("missing", "skip"), F.col("route"))
        .when(F.col("route") == "reuse", F.lit("reused"))
        .when(F.col("decision").isin("no_probe", "no_transfer"), F.col("decision"))
        .when(F.col("decision").isin("stored", "copied"), F.lit("downloaded"))
        .otherwise(F.col("status_after"))
    )
    rows = routes.join(d.select("id", "decision"), "id", "left").join(after, "id", "left").select(
        "id", "state", "source", "route", outcome.alias("outcome"), "status_after", "retry_after", "s3_key_after",
        "last_error_after",
    )
    return rows, nxt


def transcription_claims(queue: DataFrame, videos: DataFrame, transcripts: DataFrame,
                         as_of: str, max_retries: int = schemas.DEFAULT_MAX_RETRIES) -> tuple[DataFrame, DataFrame]:
    """Routes of the queue (id, media_location) and its catalog rows with 'transcribe' routes claimed."""
    rows = queued_rows(queue, videos)
    routes = X.transcribe_routing(queue, rows, transcripts, max_retries)
    to_claim = routes.filter(F.col("route") == "transcribe")
    claimed, _ = L.apply_requests(
        rows, _request(to_claim, 1, F.lit("transcribing"), ["downloaded", "failed"], as_of, max_retries=max_retries)
    )
    return routes, claimed


def latest_replies(responses: DataFrame, providers: list[str]) -> DataFrame:
    """Per video, its latest reply (an error wins a tie) read by transcript_extract; unknown providers are errors."""
    known = F.col("provider").isin(providers)
    ex = X.transcript_extract(responses).withColumn("is_error", F.col("is_error") | ~known).withColumn(
        "error_message", F.when(~known, F.lit(UNKNOWN_PROVIDER)).otherwise(F.col("error_message"))
    ).withColumn("status_code", F.when(known, F.col("status_code")))
    order = F.struct("received_at", "is_error")
    return ex.groupBy("video_id").agg(
        F.max_by(F.struct("is_error", "text", "language", "error_message", "status_code", "raw_json", "provider"), order)
        .alias("r")
    ).select("video_id", "r.*")


def transcription_results(routes: DataFrame, claimed: DataFrame, responses: DataFrame, as_of: str, providers: list[str],
                          max_retries: int = schemas.DEFAULT_MAX_RETRIES) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Fold transcripts and provider replies onto the claimed catalog.

    Returns (per-id outcome rows, next catalog, replies to save as transcripts).
    """
    replies = latest_replies(responses, providers).withColumnRenamed("video_id", "id")
    t = routes.join(replies, "id", "left").join(claimed.select("id", F.col("status").alias("status_before")), "id", "left")
    # Without media, only a video that should have some has failed; the others still await their download.
    has_failed = F.coalesce(F.col("status_before").isin("downloaded", "transcribing"), F.lit(False))
    decision = (
        F.when((F.col("route") == "error") & ~has_failed, F.lit("not_downloaded"))
        .when(F.col("route") != "transcribe", F.col("route"))
        .when(F.col("is_error").isNull(), F.lit("no_reply"))
        .when(F.col("is_error"), F.lit("reply_failed"))
        .otherwise(F.lit("saved"))
    )
    # Replies are parsed once: requests, transcripts and outcome rows all come from what is written here.
    t = written(t.withColumn("decision", decision), "transcription-decisions")
    preflight = _failure_request(
        t.filter(F.col("decision") == "error").select("id", F.lit(None).cast("int").alias("code"),
                                                      F.lit(PREFLIGHT_MESSAGE).alias("message")),
        2, PREFLIGHT_CONTEXT, as_of, max_retries,
    )
    complete = _request(t.filter(F.col("decision").isin("complete", "saved")), 2, F.lit("completed"), None, as_of, max_retries=max_retries)
    failed = _failure_request(
        t.filter(F.col("decision") == "reply_failed").select("id", F.col("status_code").alias("code"),
                                                             F.col("error_message").alias("message")),
        2, TRANSCRIBE_CONTEXT, as_of, max_retries,
    )
    nxt, _ = L.apply_requests(claimed, preflight.unionByName(complete).unionByName(failed))
    saved = t.filter(F.col("decision") == "saved").select(
        F.col("id").alias("video_id"), "raw_json", "provider", "text", "language"
    )
    after = _after(nxt)
    outcome = (
        F.when(F.col("decision").isin("saved", "no_reply", "not_downloaded"), F.col("decision"))
        .when(F.col("decision") == "reply_failed", F.col("status_after"))
        .otherwise(F.col("route"))
    )
    rows = t.join(after, "id", "left").select(
        "id", "route", outcome.alias("outcome"), "status_after", "retry_after", "last_error_after", "decision"
    )
    return rows, nxt, saved
