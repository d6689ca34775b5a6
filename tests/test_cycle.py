"""The ingest cycle: a stopped and resumed cycle equals one straight cycle; retries end in the abandoned list."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from docketflow import schemas
from docketflow.operators import lifecycle as L
from docketflow.operators import reports as R
from docketflow.plans.cycle import StopCycle, ingest_cycle


def rows(df, drop=()):
    return sorted((tuple(r) for r in df.drop(*drop).collect()), key=str)


def test_resumed_cycle_equals_straight_cycle(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.01")
    straight = ingest_cycle(spark, base, str(tmp_path / "a"))
    with pytest.raises(StopCycle):
        ingest_cycle(spark, base, str(tmp_path / "b"), until="download_claimed")
    resumed = ingest_cycle(spark, base, str(tmp_path / "b"))
    for name in ("videos", "transcripts", "job_runs"):
        assert rows(straight[name]) == rows(resumed[name]), name
    assert rows(straight["job_logs"], drop=("id",)) == rows(resumed["job_logs"], drop=("id",))
    ids = straight["job_logs"].agg(F.count("id"), F.count_distinct("id")).first()
    assert ids[0] == ids[1]
    opened = straight["job_runs"].filter(F.col("executor") == "worker-spark")
    assert opened.filter(F.col("status") == "running").count() == 0
    # Every lane with queued videos has a run, also one without pages.
    queued = R.work_queue(straight["videos"]).select("state", "source").distinct()
    assert queued.join(opened, ["state", "source"], "left_anti").count() == 0
    assert (tmp_path / "a" / "slug_rejects").is_dir()
    with pytest.raises(ValueError, match="days"):
        ingest_cycle(spark, base, str(tmp_path / "b"), days=3)


def test_five_retryable_failures_abandon_a_video(spark):
    video = dict(id="v", state="MI", source="senate", external_id="e", slug="s", title="t", hearing_date=None,
                 video_page_url=None, original_video_url=None, s3_key=None, status="pending", retry_count=0,
                 last_error=None, created_at=None, updated_at=None)
    videos = spark.createDataFrame([video], schemas.VIDEOS)
    t0 = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)
    requests = spark.createDataFrame(
        [("v", 2 * i + 1, "downloading", ["pending", "failed"], None, None, False, None, t0 + dt.timedelta(hours=2 * i))
         for i in range(6)],
        schemas.TRANSITION_REQUESTS,
    )
    failures = spark.createDataFrame(
        [("v", 2 * i + 2, "Upload failed", 503, None, "unavailable", t0 + dt.timedelta(hours=2 * i + 1))
         for i in range(6)],
        schemas.FAILURE_EVENTS,
    )
    reqs = L.requests_from_table(requests, None, timed=True).unionByName(
        L.requests_from_failures(failures, None, timed=True)
    )
    final, outcomes = L.apply_requests(videos, reqs)
    row = final.first()
    assert (row.status, row.retry_count) == ("failed", 5)
    assert R.work_queue(final).count() == 0
    assert [r.id for r in R.abandoned_videos(final).collect()] == ["v"]
    accepted = {r.seq: r.accepted for r in outcomes.collect()}
    assert accepted[11] is False and accepted[12] is False
