"""Steps whose cost must not grow faster than their tables: what they share is written once, and pages are spread over tasks."""

from docketflow import schemas
from docketflow.operators import catalog as C
from docketflow.plans import steps as S
from docketflow.sources import pages as P


def _videos(spark, *ids):
    values = {"state": "NY", "source": "house", "status": "pending", "retry_count": 0}
    rows = [tuple({**values, "id": i, "external_id": i, "slug": i}.get(c) for c in schemas.VIDEO_COLUMNS) for i in ids]
    return spark.createDataFrame(rows, schemas.VIDEOS)


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_checked_catalog_removes_copies_once(spark):
    good, bad = C.validated_load(_videos(spark, "a", "a", "b", ""))
    assert "Aggregate" not in _plan(good) + _plan(bad)
    assert sorted(r.id for r in good.collect()) == ["a", "b"]
    assert [(r.id, r.broken_rules) for r in bad.collect()] == [("", ["external_id_missing", "slug_missing"])]


def test_pages_are_parsed_by_many_tasks(spark):
    """A small file of pages is one input partition, but holds work for many tasks."""
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    archive = spark.createDataFrame([], schemas.TABLES["archive_pages"]).coalesce(1)
    listing = spark.createDataFrame([], schemas.TABLES["listing_pages"]).coalesce(1)
    for parsed in (P.archive_links(archive).select("position"), P.listing_pages_classified(listing).select("outcome")):
        assert "RepartitionByExpression [snapshot_id" in _plan(parsed) and f"], {tasks}" in _plan(parsed)


def test_claims_put_the_catalog_together_once(spark):
    videos = _videos(spark, "a", "b")
    routes, claimed = S.download_claims(videos.select("id", "state", "source").filter("id = 'a'"), videos, "2027-01-01 00:00:00")
    assert claimed.inputFiles() and all("queued-rows" in file for file in claimed.inputFiles())
    assert [(r.id, r.route) for r in routes.collect()] == [("a", "claim")]
    assert [(r.id, r.status) for r in claimed.collect()] == [("a", "downloading")]
