"""Jobs whose results follow from those of other jobs, and long request histories."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from docketflow import schemas
from docketflow.operators import lifecycle as L
from docketflow.plans import jobs
from docketflow.sources.tables import Tables
from tests.test_lifecycle import loop_transitions


@pytest.fixture(params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_ten_thousand_requests_for_one_video(spark):
    video = dict.fromkeys(schemas.VIDEO_COLUMNS) | dict(id="v", state="MI", source="house", external_id="e", slug="s", status="pending", retry_count=0)
    names = ["downloading", "failed", "pending", "completed"]
    requests = [
        dict(id="v", seq=n, status=names[n % 4], allowed_statuses=None if n % 3 else ["pending", "failed"], s3_key=None, last_error=str(n),
             increment_retry=n % 5000 == 0, max_retries=5, requested_at=None)
        for n in range(1, 10_001)
    ]
    want, _ = loop_transitions([dict(video)], [dict(r) for r in requests])
    _, outcomes = L.status_transition(
        spark.createDataFrame([video], schemas.VIDEOS), spark.createDataFrame(requests, schemas.TRANSITION_REQUESTS), "2027-01-01 00:00:00")
    got = {r.seq: (r.id, r.accepted, r.status_before, r.status_after, r.retry_before, r.retry_after) for r in outcomes.collect()}
    assert len(got) == 10_000 and got == want


def test_lookback_keeps_archive_dates_from_the_cutoff_and_listing_dates_after_it(spark, tables_dir):
    t, days = Tables(spark, tables_dir), 30
    archive = {r.snapshot_id: r.fetched_at for r in t.archive_pages.collect()}
    listing = {r.snapshot_id: r.at for r in t.listing_pages.groupBy("snapshot_id").agg(F.min("fetched_at").alias("at")).collect()}
    back = dt.timedelta(days=days)
    want = set()
    for r in jobs.hearing_dates_job(spark, tables_dir).where("hearing_date IS NOT NULL").withColumn("day", F.col("hearing_date").cast("timestamp")).collect():
        if r.day >= archive[r.snapshot_id] - back:
            want.add(("archive", r.snapshot_id, 1, r.position, r.day))
    dated = jobs.listing_records_job(spark, tables_dir).withColumn("day", F.coalesce(F.nullif("date", F.lit("")), F.nullif("original_date", F.lit(""))))
    shape = r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:?\d\d)$"
    for r in dated.where(F.col("day").rlike(shape)).withColumn("day", F.expr("try_cast(day AS timestamp)")).where("day IS NOT NULL").collect():
        if r.day > listing[r.snapshot_id] - back:
            want.add(("listing", r.snapshot_id, r.page, r.position, r.day))
    assert want and {tuple(r) for r in jobs.lookback_filter_job(spark, tables_dir, days).collect()} == want


def test_rediscovery_lists_what_the_merge_renames(spark, tables_dir):
    names = ["title", "slug", "video_page_url", "original_video_url"]
    before = {r.id: r for r in Tables(spark, tables_dir).videos.collect()}
    want = set()
    for r in jobs.video_upsert_job(spark, tables_dir, days=400).collect():
        old = before.get(r.id)
        if old and any(old[c] != r[c] for c in names):
            want.add((r.id, r.state, r.source, r.external_id, *[x[c] for c in names for x in (old, r)]))
    assert {tuple(r) for r in jobs.rediscovery_changes_job(spark, tables_dir, days=400).collect()} == want


def test_a_run_opens_for_every_lane(spark, tables_dir):
    t = Tables(spark, tables_dir)
    lanes = {(r.state, r.source) for pages in (t.archive_pages, t.listing_pages) for r in pages.select("state", "source").distinct().collect()}
    runs = jobs.run_open_job(spark, tables_dir).collect()
    assert len({r.id for r in runs}) == len(runs) == len(lanes)
    start = dt.datetime(2027, 1, 1)
    assert {tuple(r)[1:] for r in runs} == {(*lane, "worker-spark", start, None, "running", 0, 0, 0, None) for lane in lanes}
