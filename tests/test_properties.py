"""Properties: the status fold equals the loop on random sequences and never passes the retry limit;
the queue pass accounts for every queued video; results do not depend on the partition count."""

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from docketflow import schemas
from docketflow.operators import lifecycle as L
from docketflow.plans import jobs
from tests.test_lifecycle import loop_transitions

STATUSES = schemas.VIDEO_STATUSES + ["FAILED"]

request = st.fixed_dictionaries({
    "status": st.sampled_from(STATUSES),
    "allowed_statuses": st.one_of(st.none(), st.lists(st.sampled_from(STATUSES), max_size=3)),
    "s3_key": st.one_of(st.none(), st.sampled_from(["k1", "k2"])),
    "last_error": st.one_of(st.none(), st.just("e")),
    "increment_retry": st.booleans(),
    "max_retries": st.one_of(st.none(), st.integers(min_value=0, max_value=6)),
})
video = st.fixed_dictionaries({
    "status": st.sampled_from(STATUSES),
    "retry_count": st.one_of(st.none(), st.integers(min_value=0, max_value=6)),
})


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(videos=st.lists(video, min_size=1, max_size=3), requests=st.lists(
    st.tuples(st.integers(min_value=0, max_value=3), request), min_size=1, max_size=8))
def test_fold_equals_loop_and_respects_limit(spark, videos, requests):
    vrows = []
    for i, v in enumerate(videos):
        vrows.append(dict(id=f"v{i}", state="MI", source="house", external_id=f"e{i}", slug=f"s{i}", title=None,
                          hearing_date=None, video_page_url=None, original_video_url=None, s3_key=None,
                          last_error=None, created_at=None, updated_at=None, **v))
    rrows = [dict(id=f"v{target}", seq=n + 1, requested_at=None, **r) for n, (target, r) in enumerate(requests)]
    want, final = loop_transitions([dict(r) for r in vrows], [dict(r) for r in rrows])
    nxt, outcomes = L.status_transition(spark.createDataFrame(vrows, schemas.VIDEOS),
                                        spark.createDataFrame(rrows, schemas.TRANSITION_REQUESTS),
                                        "2027-01-01 00:00:00")
    got = {r.seq: (r.id, r.accepted, r.status_before, r.status_after, r.retry_before, r.retry_after)
           for r in outcomes.collect()}
    assert got == want
    start = {r["id"]: r["retry_count"] for r in vrows}
    for r in nxt.collect():
        limits = [q["max_retries"] if q["max_retries"] is not None else 5 for q in rrows if q["id"] == r.id]
        if r.retry_count is not None and r.retry_count != start[r.id]:
            assert r.retry_count <= max(limits)


def test_queue_pass_accounts_for_every_video(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    rows = jobs.process_queue_job(spark, base)
    queued = jobs.work_queue_job(spark, base).count()
    counts = {r.counted: r.n for r in rows.groupBy("counted").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert sum(counts.values()) == queued == rows.select("id").distinct().count()
    assert set(counts) <= {"processed", "failed"}


def test_results_do_not_depend_on_partition_count(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([sorted(map(tuple, job(spark, base).collect()), key=str) for job in (
                jobs.abandoned_videos_job, jobs.run_log_job, jobs.senate_discovery_job, jobs.status_transition_job)])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_positions_are_dense_per_group_including_null_groups(spark):
    from docketflow.operators.ranking import ordered_position

    rows = [(g, i) for g in ("a", "b", None) for i in range(7)] + [("a", 100)]
    df = spark.createDataFrame(rows, "g string, v int").repartition(3)
    out = ordered_position(df, ["g"], [F.col("v")]).collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r.g, []).append((r.v, r.rank))
    for g, pairs in by_group.items():
        pairs.sort()
        assert [rank for _, rank in pairs] == list(range(1, len(pairs) + 1)), g
    assert len(out) == len(rows)
