"""Transcript replies and merges, run summaries and closing, and the approximate reports."""

import datetime as dt
import json

from pyspark.sql import functions as F

from docketflow import schemas
from docketflow.operators import runs as U
from docketflow.plans import jobs

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 12, 1, tzinfo=UTC)


def replies(spark, rows):
    return spark.createDataFrame(rows, schemas.PROVIDER_RESPONSES)


def runs_df(spark, rows):
    full = []
    for r in rows:
        d = dict(id=None, state="MI", source="senate", executor="w", start_time=None, end_time=None, status="running",
                 items_discovered=0, items_processed=0, items_failed=0, error_summary=None)
        d.update(r)
        full.append(d)
    return spark.createDataFrame(full, schemas.JOB_RUNS)


def test_run_summary_durations(spark):
    s = dt.datetime(2026, 12, 1)
    df = runs_df(spark, [dict(id="a", start_time=s, end_time=s + dt.timedelta(seconds=59)),
                         dict(id="b", start_time=s, end_time=s + dt.timedelta(seconds=125)),
                         dict(id="c", start_time=s, end_time=None),
                         dict(id="d", start_time=s, end_time=s + dt.timedelta(seconds=3725)),
                         dict(id="e", start_time=s, end_time=s - dt.timedelta(seconds=5))])
    got = {r.id: (r.duration_seconds, r.duration_text) for r in U.run_summary(df).collect()}
    assert got == {"a": (59, "59s"), "b": (125, "2m 5s"), "c": (None, "0s"), "d": (3725, "62m 5s"), "e": (-5, "0s")}


def test_health_bands(spark):
    s = dt.datetime(2026, 12, 30)
    df = runs_df(spark, [
        dict(id="1", state="A", start_time=s, items_processed=0, items_failed=0),
        dict(id="2", state="B", start_time=s, items_processed=4, items_failed=1),
        dict(id="3", state="C", start_time=s, items_processed=79, items_failed=21),
        dict(id="4", state="D", start_time=s, items_processed=9999, items_failed=1),
        dict(id="5", state="E", start_time=s, items_processed=23, items_failed=57),
    ])
    rep = {r.state: (r.band, None if r.success_pct is None else float(r.success_pct))
           for r in U.health_report(U.daily_summary(df, "2027-01-01 00:00:00", 7)).collect()}
    assert rep == {"A": ("green", 100.0), "B": ("yellow", 80.0), "C": ("red", 79.0), "D": ("yellow", 100.0),
                   "E": ("red", 28.8)}


def test_finalize(spark):
    s = dt.datetime(2026, 12, 30)
    runs = runs_df(spark, [dict(id="a", start_time=s), dict(id="b", start_time=s), dict(id="c", start_time=s),
                           dict(id="d", start_time=s, status="completed")])
    events = spark.createDataFrame([("b", 1, "failed", 2, s), ("c", 2, "processed", 3, s), ("c", 2, "processed", 3, s),
                                    ("c", 3, "Processed", 9, s)], schemas.RUN_EVENTS)
    logs = spark.createDataFrame([(1, "a", "ERROR", "CRITICAL JOB FAILURE: db down", s),
                                  (2, "a", "ERROR", "CRITICAL JOB FAILURE: later", s + dt.timedelta(seconds=1))],
                                 schemas.JOB_LOGS)
    closed, crash = U.run_finalize(runs, events, logs, "2027-01-01 00:00:00")
    got = {r.id: (r.status, r.error_summary, r.items_failed, r.items_processed) for r in closed.collect()}
    assert got == {"a": ("failed", "db down", 0, 0), "b": ("completed_with_errors", None, 2, 0),
                   "c": ("completed", None, 0, 3), "d": ("completed", None, 0, 0)}
    assert [r.message for r in crash.collect()] == ["Fatal crash: db down"]


def _rank_ok(values, q, got):
    """True when `got` is a population value whose 1-based rank is within 1% of n of ceil(q * n)."""
    import math

    ordered = sorted(values)
    n = len(ordered)
    target = max(1, math.ceil(q * n))
    slack = max(1, math.floor(0.01 * n))
    ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
    return any(abs(r - target) <= slack for r in ranks)


def test_approx_reports_are_within_bounds(spark, data_root):
    from docketflow.operators import discovery as D
    from docketflow.sources import pages as P
    from docketflow.sources.tables import read_table

    base = f"{data_root}/sf0.1"
    est = {(r.state, r.source): r.est_distinct for r in jobs.approx_distinct_hearings_job(spark, base).collect()}
    archive, listing = read_table(spark, base, "archive_pages"), read_table(spark, base, "listing_pages")
    ids = D.house_videos(P.archive_links(archive)).select("state", "source", "external_id").unionByName(
        D.senate_videos(P.listing_records(P.listing_pages_classified(listing))).select("state", "source", "external_id")
    )
    exact = {(r.state, r.source): r.n
             for r in ids.groupBy("state", "source").agg(F.count_distinct("external_id").alias("n")).collect()}
    assert set(est) == set(exact)
    for lane, n in exact.items():
        assert abs(est[lane] - n) <= 0.05 * n

    lengths = {}
    for r in read_table(spark, base, "transcripts").filter(F.col("text").isNotNull()).select(
            "language", F.length("text").alias("n")).collect():
        lengths.setdefault(r.language, []).append(r.n)
    for r in jobs.transcript_length_quantiles_job(spark, base).collect():
        values = lengths[r.language]
        assert r.n == len(values) and r.min_len == min(values) and r.max_len == max(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, q, got)

    durations = {}
    for r in read_table(spark, base, "job_runs").filter(
            F.col("end_time").isNotNull() & (F.col("end_time") >= F.col("start_time"))).collect():
        durations.setdefault((r.state, r.source), []).append(int((r.end_time - r.start_time).total_seconds()))
    for r in jobs.run_duration_quantiles_job(spark, base).collect():
        values = durations[(r.state, r.source)]
        assert r.n == len(values) and r.max_seconds == max(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, q, got)
