"""Status transitions and failures: the Spark fold against a plain loop over the same rows."""

import datetime as dt

from pyspark.sql import functions as F

from docketflow import schemas
from docketflow.operators import lifecycle as L
from docketflow.sources.tables import Tables

AS_OF = "2027-01-01 00:00:00"
UTC = dt.timezone.utc


def loop_transitions(videos, requests):
    """Reference: apply requests per video in seq order with a Python loop."""
    rows = {v["id"]: dict(v) for v in videos}
    out = {}
    for r in sorted(requests, key=lambda r: r["seq"]):
        row = rows.get(r["id"])
        if row is None:
            out[r["seq"]] = (r["id"], False, None, None, None, None)
            continue
        limit = 5 if r["max_retries"] is None else r["max_retries"]
        allowed = r["allowed_statuses"]
        ok = (row["retry_count"] is not None and row["retry_count"] < limit
              and (allowed is None or row["status"] in allowed))
        before = (row["status"], row["retry_count"])
        if ok:
            row["status"] = r["status"]
            if r["s3_key"] is not None:
                row["s3_key"] = r["s3_key"]
            row["last_error"] = r["last_error"]
            if r["increment_retry"]:
                row["retry_count"] += 1
        out[r["seq"]] = (r["id"], ok, before[0], row["status"], before[1], row["retry_count"])
    return out, rows


def test_transitions_match_loop(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.01")
    videos = [r.asDict() for r in t.videos.dropDuplicates(["id"]).collect()]
    requests = [r.asDict() for r in t.transition_requests.dropDuplicates(["seq"]).collect()]
    want, final = loop_transitions(videos, requests)
    nxt, outcomes = L.status_transition(t.videos, t.transition_requests, AS_OF)
    got = {r.seq: (r.id, r.accepted, r.status_before, r.status_after, r.retry_before, r.retry_after)
           for r in outcomes.collect()}
    assert got == want
    got_final = {r.id: (r.status, r.retry_count, r.s3_key, r.last_error) for r in nxt.collect()}
    assert got_final == {k: (v["status"], v["retry_count"], v["s3_key"], v["last_error"]) for k, v in final.items()}


def _video(spark, rows):
    full = []
    base = dict(state="MI", source="house", external_id="e", slug="s", title="t", hearing_date=None,
                video_page_url=None, original_video_url=None, s3_key=None, last_error=None, created_at=None,
                updated_at=None)
    for r in rows:
        d = dict(base)
        d.update(r)
        full.append(d)
    return spark.createDataFrame(full, schemas.VIDEOS)


def _requests(spark, rows):
    base = dict(allowed_statuses=None, s3_key=None, last_error=None, increment_retry=False, max_retries=None,
                requested_at=None)
    full = []
    for r in rows:
        d = dict(base)
        d.update(r)
        full.append(d)
    return spark.createDataFrame(full, schemas.TRANSITION_REQUESTS)


def test_two_claims_first_wins_and_limit(spark):
    v = _video(spark, [dict(id="a", status="pending", retry_count=0), dict(id="b", status="failed", retry_count=5),
                       dict(id="c", status="pending", retry_count=None)])
    claim = ["pending", "failed"]
    reqs = _requests(spark, [
        dict(id="a", seq=1, status="downloading", allowed_statuses=claim),
        dict(id="a", seq=2, status="downloading", allowed_statuses=claim),
        dict(id="b", seq=3, status="failed", allowed_statuses=None),
        dict(id="c", seq=4, status="downloading", allowed_statuses=None),
        dict(id="a", seq=5, status="x", allowed_statuses=[]),
        dict(id="a", seq=6, status="failed", allowed_statuses=["DOWNLOADING"]),
        dict(id="zz", seq=7, status="failed"),
    ])
    nxt, out = L.status_transition(v, reqs, AS_OF)
    acc = {r.seq: r.accepted for r in out.collect()}
    assert acc == {1: True, 2: False, 3: False, 4: False, 5: False, 6: False, 7: False}
    a = nxt.filter(F.col("id") == "a").first()
    assert a.status == "downloading"
    assert a.updated_at == dt.datetime(2027, 1, 1)


def test_failure_apply_retry_then_abandoned(spark):
    # Made-up processing errors for the test.
    v = _video(spark, [dict(id="a", status="downloading", retry_count=4), dict(id="b", status="completed", retry_count=0),
                       dict(id="c", status="pending", retry_count=0)])
    failures = spark.createDataFrame([
        ("a", 1, "Upload failed", 503, None, "unavailable", None),
        ("b", 2, "Upload failed", 503, None, "unavailable", None),
        ("c", 3, "Upload failed", None, None, "Upload failed: disk full", None),
        ("c", 4, "Upload failed", 503, None, "later", None),
    ], "video_id string, seq bigint, context string, status_code int, sdk_status_code int, message string, occurred_at timestamp")
    nxt, _ = L.failure_apply(v, failures, AS_OF)
    got = {r.id: (r.status, r.retry_count, r.last_error) for r in nxt.collect()}
    assert got["a"] == ("failed", 5, "[Upload failed] unavailable")
    assert got["b"] == ("completed", 0, None)
    # Not retryable: permanent, retries unchanged; later failures of the video are refused.
    assert got["c"] == ("permanent_failure", 0, "Upload failed: disk full")


def test_stuck_threshold_is_strict(spark):
    as_of = dt.datetime(2027, 1, 1, tzinfo=UTC)
    v = _video(spark, [
        dict(id="a", status="downloading", retry_count=1, updated_at=as_of - dt.timedelta(hours=10)),
        dict(id="b", status="transcribing", retry_count=1, updated_at=as_of - dt.timedelta(hours=10, seconds=1)),
        dict(id="c", status="downloading", retry_count=1, updated_at=None),
        dict(id="d", status="pending", retry_count=1, updated_at=as_of - dt.timedelta(days=9)),
    ])
    rec = L.stuck_recovery(v, AS_OF)
    got = {r.id: r.status for r in rec.collect()}
    assert got == {"a": "downloading", "b": "failed", "c": "downloading", "d": "pending"}
    counts = L.stuck_counts(rec).first()
    assert (counts.reset, counts.warning) == (1, "Reset 1 stuck videos to FAILED state.")


def test_replay_twice_is_stable(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.01")
    once = L.lifecycle_replay(t.videos, t.transition_requests, t.failure_events)
    again = L.lifecycle_replay(t.videos, t.transition_requests, t.failure_events)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)
