"""Fixed schemas of the stored tables and of the landed inputs.

Stored tables keep zone-aware instants as ``timestamp`` and wall-clock UTC
times as ``timestamp_ntz``. Nothing is inferred at read time.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, B = T.StringType(), T.IntegerType(), T.LongType(), T.BooleanType()
TS, NTZ = T.TimestampType(), T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


VIDEOS = _struct(
    ("id", S), ("state", S), ("source", S), ("external_id", S), ("slug", S), ("title", S),
    ("hearing_date", TS), ("video_page_url", S), ("original_video_url", S), ("s3_key", S),
    ("status", S), ("retry_count", I), ("last_error", S), ("created_at", TS), ("updated_at", TS),
)
VIDEO_COLUMNS = [f.name for f in VIDEOS.fields]

TRANSCRIPTS = _struct(
    ("id", S), ("video_id", S), ("text", S), ("raw_json", S), ("provider", S), ("language", S),
    ("created_at", TS),
)
TRANSCRIPT_COLUMNS = [f.name for f in TRANSCRIPTS.fields]

JOB_RUNS = _struct(
    ("id", S), ("state", S), ("source", S), ("executor", S), ("start_time", NTZ), ("end_time", NTZ),
    ("status", S), ("items_discovered", I), ("items_processed", I), ("items_failed", I),
    ("error_summary", S),
)
JOB_RUN_COLUMNS = [f.name for f in JOB_RUNS.fields]

JOB_LOGS = _struct(("id", L), ("run_id", S), ("level", S), ("message", S), ("created_at", NTZ))
JOB_LOG_COLUMNS = [f.name for f in JOB_LOGS.fields]

RUN_EVENTS = _struct(("run_id", S), ("seq", L), ("kind", S), ("n", I), ("ts", NTZ))

ARCHIVE_PAGES = _struct(
    ("state", S), ("source", S), ("snapshot_id", L), ("fetched_at", TS), ("http_status", I), ("html", S),
)

LISTING_PAGES = _struct(
    ("state", S), ("source", S), ("snapshot_id", L), ("page", I), ("fetched_at", TS),
    ("http_status", I), ("body", S),
)

TRANSITION_REQUESTS = _struct(
    ("id", S), ("seq", L), ("status", S), ("allowed_statuses", T.ArrayType(S, True)), ("s3_key", S),
    ("last_error", S), ("increment_retry", B), ("max_retries", I), ("requested_at", TS),
)

FAILURE_EVENTS = _struct(
    ("video_id", S), ("seq", L), ("context", S), ("status_code", I), ("sdk_status_code", I),
    ("message", S), ("occurred_at", TS),
)

SOURCE_PROBES = _struct(("url", S), ("status_code", I), ("error", S), ("probed_at", TS))

TRANSFER_OUTCOMES = _struct(
    ("video_id", S), ("key", S), ("bytes", L), ("exit_code", I), ("timed_out", B), ("status_code", I),
    ("error", S), ("finished_at", TS),
)

PROVIDER_RESPONSES = _struct(
    ("video_id", S), ("provider", S), ("raw_json", S), ("status_code", I), ("error", S),
    ("received_at", TS),
)

STATUS_CHANGES = _struct(
    ("video_id", S), ("seq", L), ("status", S), ("retry_count", I), ("last_error", S), ("changed_at", TS),
)

# Record fields read out of each listing element, as (output column, JSON path).
LISTING_RECORD_FIELDS = [
    ("record_id", "$._id"),
    ("date", "$.date"),
    ("original_date", "$.original_date"),
    ("user", "$.user"),
    ("filename", "$.metadata.filename"),
    ("description", "$.metadata.description"),
    ("original_filename", '$.metadata["original filename"]'),
    ("duration", "$.metadata.duration"),
]

# The discovered-video row every source adapter emits, plus its arrival order.
DISCOVERED = _struct(
    ("state", S), ("source", S), ("external_id", S), ("slug", S), ("title", S), ("hearing_date", TS),
    ("video_page_url", S), ("original_video_url", S), ("arrival_at", TS), ("snapshot_id", L),
    ("page", I), ("position", I),
)
DISCOVERED_COLUMNS = [f.name for f in DISCOVERED.fields]

TABLES = {
    "videos": VIDEOS,
    "transcripts": TRANSCRIPTS,
    "job_runs": JOB_RUNS,
    "job_logs": JOB_LOGS,
    "run_events": RUN_EVENTS,
    "archive_pages": ARCHIVE_PAGES,
    "listing_pages": LISTING_PAGES,
    "transition_requests": TRANSITION_REQUESTS,
    "failure_events": FAILURE_EVENTS,
    "source_probes": SOURCE_PROBES,
    "transfer_outcomes": TRANSFER_OUTCOMES,
    "provider_responses": PROVIDER_RESPONSES,
    "status_changes": STATUS_CHANGES,
}

VIDEO_STATUSES = [
    "pending", "downloading", "downloaded", "transcribing", "completed", "failed", "permanent_failure",
]
ACTIVE_STATUSES = ["pending", "downloading", "downloaded", "transcribing"]
RUN_STATUSES = ["running", "completed", "failed", "completed_with_errors"]
LOG_LEVELS = ["INFO", "WARN", "ERROR"]

DEFAULT_MAX_RETRIES = 5
DEFAULT_STUCK_HOURS = 10
DEFAULT_QUEUE_LIMIT = 1000
