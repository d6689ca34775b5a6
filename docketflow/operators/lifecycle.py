"""Guarded status lifecycle: transitions, failures, stuck-row recovery, retry resets, reviews.

A transition request is accepted when the video exists, its current status is in
the request's allowed list (NULL means any, an empty list accepts nothing) and its
retry count, before the change, is below the request's limit. Requests of one video
apply in order, each against the row the earlier accepted ones left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketflow import schemas
from docketflow.functions.errors import error_code, is_retryable
from docketflow.sources.tables import distinct_videos

STUCK_MESSAGE = "Auto-Reset: Job stuck in processing state"
STUCK_STATUSES = ["downloading", "transcribing"]
MANUAL_REVIEW_PREFIX = "Manual Review: "

# Columns of a normalised request, whatever produced it (a request table or an error).
REQUEST_COLUMNS = [
    "id", "seq", "ev_time", "ev_rank", "status", "allowed_statuses", "s3_key", "last_error",
    "increment_retry", "max_retries", "applied_at",
]


def failure_classify(failures: DataFrame) -> DataFrame:
    """Adds the effective error `code` and the `retryable` label to each error row."""
    code = error_code(F.col("status_code"), F.col("sdk_status_code"), F.col("message"))
    return failures.withColumn("code", code).withColumn("retryable", is_retryable(F.col("code"), F.col("message")))


def failure_message(context: Column, message: Column) -> Column:
    """`[context] message`, unless the message already contains the context (case-sensitive)."""
    ctx = F.coalesce(context, F.lit(""))
    msg = F.coalesce(message, F.lit(""))
    return F.when(F.instr(msg, ctx) > 0, msg).otherwise(F.concat(F.lit("["), ctx, F.lit("] "), msg))


def requests_from_table(requests: DataFrame, as_of: str | None, timed: bool = False) -> DataFrame:
    """Normalise status-change requests. `timed` orders by request time and stamps that time."""
    req = requests.dropDuplicates(["seq"])
    applied = F.col("requested_at") if timed else F.lit(as_of).cast("timestamp")
    return req.select(
        "id", "seq",
        (F.col("requested_at") if timed else F.lit(None).cast("timestamp")).alias("ev_time"),
        F.lit(0).alias("ev_rank"),
        "status", "allowed_statuses", "s3_key", "last_error", "increment_retry", "max_retries",
        applied.alias("applied_at"),
    )


def requests_from_failures(failures: DataFrame, as_of: str | None, timed: bool = False) -> DataFrame:
    """Turn processing errors into requests: retryable -> failed with a retry, else permanent_failure."""
    f = failure_classify(failures.dropDuplicates(["seq"]))
    applied = F.col("occurred_at") if timed else F.lit(as_of).cast("timestamp")
    return f.select(
        F.col("video_id").alias("id"), "seq",
        (F.col("occurred_at") if timed else F.lit(None).cast("timestamp")).alias("ev_time"),
        F.lit(1).alias("ev_rank"),
        F.when(F.col("retryable"), F.lit("failed")).otherwise(F.lit("permanent_failure")).alias("status"),
        F.array(*[F.lit(s) for s in schemas.ACTIVE_STATUSES]).alias("allowed_statuses"),
        F.lit(None).cast("string").alias("s3_key"),
        failure_message(F.col("context"), F.col("message")).alias("last_error"),
        F.col("retryable").alias("increment_retry"),
        F.lit(schemas.DEFAULT_MAX_RETRIES).alias("max_retries"),
        applied.alias("applied_at"),
    )


_STATE = ["status", "retry_count", "s3_key", "last_error", "updated_at"]


def _fold_step(acc: Column, r: Column) -> Column:
    """One request against the row state: accept or refuse, and record the outcome."""
    limit = F.coalesce(r["max_retries"], F.lit(schemas.DEFAULT_MAX_RETRIES))
    allowed = r["allowed_statuses"]
    status_ok = allowed.isNull() | F.coalesce(F.array_contains(allowed, acc["status"]), F.lit(False))
    ok = F.coalesce(acc["retry_count"] < limit, F.lit(False)) & status_ok
    retry = F.when(ok & F.coalesce(r["increment_retry"], F.lit(False)), acc["retry_count"] + 1).otherwise(acc["retry_count"])
    status = F.when(ok, r["status"]).otherwise(acc["status"])
    outcome = F.struct(
        r["seq"].alias("seq"), r["ev_rank"].alias("ev_rank"), ok.alias("accepted"),
        acc["status"].alias("status_before"), status.alias("status_after"),
        acc["retry_count"].alias("retry_before"), retry.alias("retry_after"),
    )
    return F.struct(
        status.alias("status"),
        retry.alias("retry_count"),
        F.when(ok & r["s3_key"].isNotNull(), r["s3_key"]).otherwise(acc["s3_key"]).alias("s3_key"),
        F.when(ok, r["last_error"]).otherwise(acc["last_error"]).alias("last_error"),
        F.when(ok, r["applied_at"]).otherwise(acc["updated_at"]).alias("updated_at"),
        F.concat(acc["outcomes"], F.array(outcome)).alias("outcomes"),
    )


_OUTCOMES = ("array<struct<seq:bigint,ev_rank:int,accepted:boolean,status_before:string,status_after:string,"
             "retry_before:int,retry_after:int>>")
# Requests are folded in runs of this many: adding an outcome then copies only those of its run, not all earlier ones.
_RUN = 64


def _fold(row: Column, requests: Column) -> Column:
    """A row's state after its sorted requests, and their outcomes as one array a run."""
    def state(of: Column, outcomes: Column) -> Column:
        return F.struct(*[of[c].alias(c) for c in _STATE], outcomes.alias("outcomes"))

    def fold_run(acc: Column, run: Column) -> Column:
        end = F.aggregate(run, state(acc, F.array().cast(_OUTCOMES)), _fold_step)
        # Through a one-entry array the run is computed once, however often its result is read.
        return F.transform(F.array(end), lambda x: state(x, F.concat(acc["outcomes"], F.array(x["outcomes"]))))[0]

    starts = F.sequence(F.lit(1), F.size(requests), F.lit(_RUN))
    runs = F.transform(starts, lambda at: F.slice(requests, at, F.lit(_RUN)))
    return F.aggregate(runs, state(row, F.array().cast(f"array<{_OUTCOMES}>")), fold_run)


def fold_requests(videos: DataFrame, requests: DataFrame, how: str = "inner") -> DataFrame:
    """The next catalog rows of the requested videos, each with `outcomes`, an array of what came of its requests.

    With `how` "left", all other videos follow unchanged, with NULL outcomes.

    Each video's requests are sorted by (time, NULL times last; kind; seq) and folded
    with `aggregate` against its row, all JVM-side. Requests are grouped before the
    join, so the catalog meets one row per requested video; a video's requests are
    its lifecycle steps, a short list. Write the result when more than one output needs it.
    """
    order = [F.col("ev_time").isNull().alias("k0"), F.col("ev_time").alias("k1"), F.col("ev_rank").alias("k2"),
             F.col("seq").alias("k3")]
    payload = [F.col(c) for c in REQUEST_COLUMNS if c != "id"]
    grouped = requests.groupBy("id").agg(F.array_sort(F.collect_list(F.struct(*order, *payload))).alias("_reqs"))
    row = F.struct(*_STATE)
    folded = distinct_videos(videos).join(grouped, "id", how).withColumn(
        "_fold", F.when(F.col("_reqs").isNotNull(), _fold(row, F.col("_reqs")))
    )
    new = {c: F.when(F.col("_reqs").isNotNull(), F.col(f"_fold.{c}")).otherwise(F.col(c)).alias(c) for c in _STATE}
    return folded.select(*[new.get(c, F.col(c)) for c in schemas.VIDEO_COLUMNS], F.flatten("_fold.outcomes").alias("outcomes"))


def request_outcomes(folded: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per request from the folded rows; requests for unknown videos are refused."""
    known = folded.select("id", F.explode("outcomes").alias("o")).select(
        "o.seq", "o.ev_rank", "id", "o.accepted", "o.status_before", "o.status_after", "o.retry_before", "o.retry_after"
    )
    unknown = requests.join(folded.select("id"), "id", "left_anti").select(
        "seq", "ev_rank", "id", F.lit(False).alias("accepted"),
        *[F.lit(None).cast(t).alias(n) for n, t in
          [("status_before", "string"), ("status_after", "string"), ("retry_before", "int"), ("retry_after", "int")]],
    )
    return known.unionByName(unknown)


def apply_requests(videos: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fold normalised requests into the catalog; returns (next catalog, per-request outcomes)."""
    folded = fold_requests(videos, requests, "left")
    return folded.select(*schemas.VIDEO_COLUMNS), request_outcomes(folded, requests)


def status_transition(videos: DataFrame, requests: DataFrame, as_of: str) -> tuple[DataFrame, DataFrame]:
    """Apply request rows in seq order per video; returns (next catalog, outcome per request)."""
    nxt, outcomes = apply_requests(videos, requests_from_table(requests, as_of))
    return nxt, outcomes.select("seq", "id", "accepted", "status_before", "status_after", "retry_before", "retry_after")


def failure_apply(videos: DataFrame, failures: DataFrame, as_of: str) -> tuple[DataFrame, DataFrame]:
    """Apply processing errors in seq order per video; returns (next catalog, outcome per error)."""
    return apply_requests(videos, requests_from_failures(failures, as_of))


def lifecycle_replay(videos: DataFrame, requests: DataFrame, failures: DataFrame) -> DataFrame:
    """Requests and errors together in time order (requests first on ties, then seq); final catalog."""
    reqs = requests_from_table(requests, None, timed=True).unionByName(
        requests_from_failures(failures, None, timed=True)
    )
    nxt, _ = apply_requests(videos, reqs)
    return nxt


def stuck_recovery(videos: DataFrame, as_of: str, hours: int = schemas.DEFAULT_STUCK_HOURS) -> DataFrame:
    """Rows in downloading or transcribing idle strictly longer than `hours` become failed.

    Adds `was_reset` so callers can count resets per lane without a second pass.
    """
    as_of_ts = F.lit(as_of).cast("timestamp")
    stuck = F.col("status").isin(STUCK_STATUSES) & F.coalesce(
        F.col("updated_at") < as_of_ts - F.make_dt_interval(hours=F.lit(hours)), F.lit(False)
    )
    cat = distinct_videos(videos).withColumn("was_reset", stuck)
    return cat.select(
        *[
            F.when(F.col("was_reset"), v).otherwise(F.col(c)).alias(c) if v is not None else F.col(c)
            for c, v in (
                (c, {"status": F.lit("failed"), "last_error": F.lit(STUCK_MESSAGE), "updated_at": as_of_ts}.get(c))
                for c in schemas.VIDEO_COLUMNS
            )
        ],
        "was_reset",
    )


def stuck_counts(recovered: DataFrame) -> DataFrame:
    """Per lane, how many rows `stuck_recovery` reset, and the WARN line for lanes with any."""
    counts = recovered.groupBy("state", "source").agg(F.count_if(F.col("was_reset")).alias("reset"))
    return counts.withColumn(
        "warning",
        F.when(F.col("reset") > 0, F.format_string("Reset %d stuck videos to FAILED state.", F.col("reset"))),
    )


def retry_reset(videos: DataFrame, ids: DataFrame, as_of: str) -> DataFrame:
    """Chosen videos get retry_count 0 and updated_at = as_of; status and error stay."""
    chosen = ids.select("id").distinct().withColumn("_chosen", F.lit(True))
    cat = distinct_videos(videos).join(chosen, "id", "left")
    hit = F.coalesce(F.col("_chosen"), F.lit(False))
    return cat.select(
        *[
            F.when(hit, F.lit(0)).otherwise(F.col(c)).alias(c) if c == "retry_count"
            else F.when(hit, F.lit(as_of).cast("timestamp")).otherwise(F.col(c)).alias(c) if c == "updated_at"
            else F.col(c)
            for c in schemas.VIDEO_COLUMNS
        ]
    )


def mark_permanent_failure(videos: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviewed videos become permanent_failure with 'Manual Review: reason'; the last review of an id wins.

    `reviews` has (id, reason, review_order).
    """
    last = reviews.groupBy("id").agg(F.max_by("reason", "review_order").alias("_reason"), F.lit(True).alias("_hit"))
    cat = distinct_videos(videos).join(last, "id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return cat.select(
        *[
            F.when(hit, F.lit("permanent_failure")).otherwise(F.col(c)).alias(c) if c == "status"
            else F.when(hit, F.concat(F.lit(MANUAL_REVIEW_PREFIX), F.col("_reason"))).otherwise(F.col(c)).alias(c)
            if c == "last_error"
            else F.col(c)
            for c in schemas.VIDEO_COLUMNS
        ]
    )


def abandoned_filter(videos: DataFrame, max_retries: int = schemas.DEFAULT_MAX_RETRIES) -> Column:
    return (F.col("status") == "failed") & F.coalesce(F.col("retry_count") >= max_retries, F.lit(False))


# Reference SQL (DuckDB dialect): every processing error with its effective code and retry class.
CLASSIFIED_ERRORS_SQL = """
SELECT *, CASE WHEN code IN (408, 425, 429, 499) THEN true
               WHEN code BETWEEN 500 AND 599 THEN true
               WHEN code BETWEEN 400 AND 499 THEN false
               WHEN regexp_matches(msg, '(?i)HTTP Error 40(0|1|3|4|10)') THEN false
               WHEN regexp_matches(msg, '(?i)(ECONNRESET|ETIMEDOUT|ENOTFOUND|ECONNREFUSED|EAI_AGAIN|fetch failed|socket hang up)')
               THEN true
               ELSE false END AS retryable
FROM (SELECT *, coalesce(message, '') AS msg,
             CASE WHEN coalesce(status_code, sdk_status_code, 0) = 0
                  THEN coalesce(TRY_CAST(nullif(regexp_extract(coalesce(message, ''), '(?i)status ([0-9]+)', 1), '') AS INT), 0)
                  ELSE coalesce(status_code, sdk_status_code) END AS code
      FROM failure_events)
"""

FAILURE_CLASSIFY_SQL = f"SELECT seq, video_id, code, retryable FROM ({CLASSIFIED_ERRORS_SQL})"

STUCK_RECOVERY_SQL = """
SELECT id, state, source, external_id, slug, title, hearing_date, video_page_url, original_video_url, s3_key,
       CASE WHEN s THEN 'failed' ELSE status END AS status, retry_count,
       CASE WHEN s THEN 'Auto-Reset: Job stuck in processing state' ELSE last_error END AS last_error,
       created_at, CASE WHEN s THEN TIMESTAMPTZ '2027-01-01 00:00:00+00' ELSE updated_at END AS updated_at
FROM (SELECT *, status IN ('downloading', 'transcribing')
                AND coalesce(updated_at < TIMESTAMPTZ '2027-01-01 00:00:00+00' - INTERVAL 10 HOUR, false) AS s
      FROM (SELECT DISTINCT * FROM videos))
"""

RETRY_RESET_SQL = """
SELECT * EXCLUDE (chosen) REPLACE (CASE WHEN chosen THEN 0 ELSE retry_count END AS retry_count,
                                   CASE WHEN chosen THEN TIMESTAMPTZ '2027-01-01 00:00:00+00' ELSE updated_at END AS updated_at)
FROM (SELECT DISTINCT *, id IN (SELECT id FROM videos WHERE status = 'failed' AND retry_count >= 5) AS chosen FROM videos)
"""

MARK_PERMANENT_FAILURE_SQL = """
SELECT * EXCLUDE (chosen) REPLACE (CASE WHEN chosen THEN 'permanent_failure' ELSE status END AS status,
                                   CASE WHEN chosen THEN 'Manual Review: Retries exhausted' ELSE last_error END AS last_error)
FROM (SELECT DISTINCT *, id IN (SELECT id FROM videos WHERE status = 'failed' AND retry_count >= 5) AS chosen FROM videos)
"""
