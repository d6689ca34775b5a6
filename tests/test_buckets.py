"""Bucketed table versions: only changed buckets are written, and the rows equal a plain merge."""

import os

from pyspark.sql import functions as F
from docketflow.operators import catalog as C
from docketflow.plans import jobs
from docketflow.sources.storage import written
from docketflow.sources.tables import read_table

AS_OF = "2027-01-01 00:00:00"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_catalog_rows_are_not_shuffled_to_change_some(spark, data_root, tmp_path):
    videos = read_table(spark, f"{data_root}/sf0.01", "videos")
    catalog = C.store_catalog(videos, str(tmp_path / "first"), buckets=50)
    changed = written(catalog.rows().orderBy("id").limit(5).withColumn("status", F.lit("failed")), "changed")
    plan = C.apply_changes(catalog.near(changed), changed, copies=False)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    second = C.next_catalog(catalog, changed, str(tmp_path / "second"))
    assert len([x for x in os.listdir(tmp_path / "second" / "rows") if x.startswith("_bucket=")]) <= 5
    assert rows(second.rows()) == rows(C.apply_changes(videos, changed))


def test_jobs_continue_from_a_bucketed_catalog(spark, data_root, tmp_path):
    base, folder = f"{data_root}/sf0.01", str(tmp_path / "catalog")
    C.store_catalog(read_table(spark, base, "videos"), folder, buckets=8)
    assert rows(jobs.video_upsert_job(spark, base, catalog=folder)) == rows(jobs.video_upsert_job(spark, base))
    assert rows(jobs.process_queue_job(spark, base, catalog=folder)) == rows(jobs.process_queue_job(spark, base))
