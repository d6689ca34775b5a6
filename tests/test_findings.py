"""Cases that once gave wrong results: large rankings, hostile pages, odd dates and shared keys."""

import datetime as dt
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import Window
from pyspark.sql import functions as F

from docketflow.functions.dates import iso_instant
from docketflow.functions.text import decode_entities
from docketflow import schemas
from docketflow.operators import discovery as D
from docketflow.operators import media, runs
from docketflow.operators.catalog import constraint_violations, merge_discovered
from docketflow.operators.ranking import ordered_position
from docketflow.plans import jobs
from docketflow.sources import pages as P
from docketflow.sources.lanes import LaneSource
from docketflow.sources.pages import archive_links, listing_pages_classified, listing_records


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_positions_equal_row_number_on_many_wide_rows(spark, tmp_path, coalesce):
    rows = spark.range(200_000, numPartitions=12).select(
        "id", F.when(F.col("id") % 3 > 0, "hot").otherwise((F.col("id") % 50).cast("string")).alias("g"),
        F.xxhash64("id").alias("o"), F.repeat(F.sha1(F.col("id").cast("string")), F.lit(10)).alias("wide"),
    )
    rows.write.parquet(f"{tmp_path}/rows")
    rows = spark.read.parquet(f"{tmp_path}/rows")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    try:
        found = ordered_position(rows, ["g"], [F.asc("o"), F.asc("id")]).select("id", "rank")
        want = rows.select("id", F.row_number().over(Window.partitionBy("g").orderBy("o", "id")).alias("rank"))
        assert found.count() == 200_000
        assert found.exceptAll(want).count() == 0
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)


def links(spark, html):
    page = spark.createDataFrame([("MI", "house", 1, dt.datetime(2025, 1, 1), 200, html)],
                                 "state string, source string, snapshot_id long, fetched_at timestamp, http_status int, html string")
    return [(r.position, r.href, r.link_text) for r in archive_links(page).orderBy("position").collect()]


def test_archive_parser_survives_hostile_pages(spark):
    """Made-up pages with markup that is legal, broken or very long."""
    link = '<a href="/VideoArchivePlayer?video=a.mp4">A</a>'
    want = [(1, "/VideoArchivePlayer?video=a.mp4", "A")]
    assert links(spark, f'<script>var s="<!--";</script>{link}') == want
    assert links(spark, f"<!-- <script> -->{link}<!-- {link}") == want
    assert links(spark, f"<a title={'x ' * 50_000}>no</a><script {'y' * 100_000}>{link}</script>{link}") == want
    assert links(spark, "<a href=/VideoArchivePlayer?video=o'neil.mp4 class=x>&#99999999;B</a>" + link) == [
        (1, "/VideoArchivePlayer?video=o'neil.mp4", "\ufffdB"), (2, *want[0][1:])]
    assert links(spark, '<a href="/VideoArchivePlayer?video=a.mp4" x=">" y=\'>\'>A</a>') == want


def test_references_beyond_unicode_become_replacement_characters(spark):
    text = "&#1114111;|&#1114112;|&#x10FFFF;|&#x110000;|&#x0000041;|&amp;|&#00000000065;"
    found = spark.createDataFrame([(text,)], "t string").select(decode_entities(F.col("t"))).first()[0]
    assert found == "\U0010ffff|\ufffd|\U0010ffff|\ufffd|A|&|A"


def test_only_instants_are_listing_dates(spark):
    texts = ["2025-01-02T03:04:05.678Z", "2025-01-02T03:04Z", "2025-01-02T03:04:05+02:00", "10:30", "2025", "2025-01-02T03:04:05", "2025-02-31T00:00:00Z", "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = [r.v for r in rows.select("i", iso_instant(F.col("t")).cast("string").alias("v")).orderBy("i").collect()]
    assert found == ["2025-01-02 03:04:05.678", "2025-01-02 03:04:00", "2025-01-02 01:04:05", *[None] * 6]


def test_a_repeated_json_key_keeps_the_page(spark):
    body = '{"record": 1, "record": 2, "allFiles": [{"_id": "a", "_id": "b"}]}'
    page = spark.createDataFrame([("MI", "senate", 1, 1, dt.datetime(2025, 1, 1), 200, body)],
                                 "state string, source string, snapshot_id long, page int, fetched_at timestamp, http_status int, body string")
    assert [r.record_id for r in listing_records(listing_pages_classified(page)).collect()] == ["b"]


def test_a_day_with_missing_counters_does_not_stop_the_report(spark):
    start = dt.datetime(2026, 12, 31)
    data = [("a", "MI", "house", start, 5, 1000, None), ("b", "MI", "house", start, 5, 1, 0)]
    table = spark.createDataFrame(data, "id string, state string, source string, start_time timestamp_ntz, items_discovered int, items_processed int, items_failed int")
    row = runs.health_report(runs.daily_summary(table, "2027-01-01 00:00:00")).first()
    assert (row.total_success, row.success_pct) == (1001, None)


def video(**values):
    now = dt.datetime(2026, 1, 1)
    return {"state": "MI", "source": "house", "title": "t", "hearing_date": now, "status": "pending", "retry_count": 0,
            "created_at": now, "updated_at": now, **values}


def catalog(spark, *rows):
    from docketflow import schemas

    return spark.createDataFrame([{f: video(**r).get(f) for f in schemas.VIDEO_COLUMNS} for r in rows], schemas.TABLES["videos"])


def test_separators_inside_keys_are_no_breach(spark, odd_dir):
    from docketflow.sources.tables import Tables

    t = Tables(spark, odd_dir)
    videos = catalog(spark, dict(id="1", source="a|b", external_id="c", slug="x"), dict(id="2", source="a", external_id="b|c", slug="y"))
    found = constraint_violations(videos, t.transcripts.limit(0), t.job_runs.limit(0), t.job_logs.limit(0))
    assert found.filter("columns = 'state,source,external_id'").count() == 0


def test_a_key_keeps_its_slug_when_three_videos_share_it(spark):
    videos = catalog(spark, *[dict(id=str(i), external_id="e", slug=s) for i, s in enumerate("abc")], dict(id="9", external_id="other", slug="z"))
    from docketflow.operators.catalog import NATURAL_KEY, UPDATABLE, merge_keys

    arrival = F.struct(F.lit(1).alias("n"))
    key = lambda slug: videos.filter("id = '0'").select(
        *NATURAL_KEY, *[(F.lit(slug) if c == "slug" else F.col(c)).alias(c) for c in UPDATABLE], arrival.alias("last_arrival"), "hearing_date", arrival.alias("first_arrival"))
    assert merge_keys(videos, key("b"), "2026-02-01 00:00:00").rejects.count() == 0
    assert [r.owner_id for r in merge_keys(videos, key("z"), "2026-02-01 00:00:00").rejects.collect()] == ["9"]
    assert merge_discovered is not None


def test_media_lands_below_a_uri_and_is_not_copied_twice(spark, tmp_path):
    claims = spark.createDataFrame([("1", "u", "videos/a.mp4")], "id string, url string, key string")
    root = f"file:{tmp_path}/store"
    land = lambda byte: media.land_media(claims, root, lambda: lambda row: iter([byte * 10]), min_bytes=10).collect()
    assert land(b"a")[0].bytes == 10 and land(b"b")[0].bytes == 10
    assert (tmp_path / "store/videos/a.mp4").read_bytes() == b"a" * 10
    assert [(r.key, r.length) for r in media.object_inventory(spark, root).collect()] == [("videos/a.mp4", 10)]


def test_log_lines_are_appended_once(spark, odd_dir, data_root, tmp_path):
    table = str(tmp_path / "log")
    n = jobs.run_log_job(spark, odd_dir, table).count()
    assert jobs.run_log_job(spark, odd_dir, table).count() == 0
    assert spark.read.parquet(table).count() == n > 0
    more = jobs.run_log_job(spark, f"{data_root}/sf0.01", table).count()
    assert spark.read.parquet(table).count() == n + more > n


def test_inventory_lists_every_level(spark, tmp_path):
    files = {"a.mp4": 3, "videos/_hidden/.x/b c.mp4": 5, "videos/50%/é.mp4": 7, "videos/empty.mp4": 0}
    for name, size in files.items():
        (tmp_path / "store" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "store" / name).write_bytes(b"x" * size)
    for root in (f"{tmp_path}/store", f"{tmp_path}/store/", f"file://{tmp_path}/store"):
        assert {r.key: r.length for r in media.object_inventory(spark, root).collect()} == {k: n for k, n in files.items() if n}


def test_number_texts_are_kept(spark):
    body = r'''{"record": 2, "allFiles": [{"_id": 6474.50, "date": 1e3, "user": "a \" 12, \\", "metadata": {"duration": -0.10, "filename": "7"}}, 5]}'''
    page = ("MI", "senate", 1, 1, None, 200)
    pages = spark.createDataFrame([(*page, body), (*page[:3], 2, None, 200, '{1: 2}'), (*page[:3], 3, None, 200, '{"a": 01}')], schemas.TABLES["listing_pages"])
    classified = P.listing_pages_classified(pages)
    assert {r.page: r.outcome for r in classified.collect()} == {1: "ok", 2: "failed", 3: "failed"}
    first, second = P.listing_records(classified).orderBy("position").collect()
    assert (first.record_id, first.date, first.user, first.duration, first.filename) == ("6474.50", "1e3", 'a " 12, \\', "-0.10", "7")
    assert second.record_id is None


def test_pages_follow_each_other_by_number(spark):
    pages = spark.createDataFrame([("MI", "senate", s, p, None, 500 if p != 5 else 200, "{}") for s, ps in ((1, (2, 4, 5)), (2, (2, 3, 5))) for p in ps],
                                  schemas.TABLES["listing_pages"])
    kept = D.listing_page_limits(P.listing_pages_classified(pages)).filter("kept")
    assert [(r.snapshot_id, r.page) for r in kept.collect()] == [(1, 5)]


class Feed(LaneSource):
    """A made-up feed with one video in each of two parts."""

    @classmethod
    def name(cls):
        return "test_feed"

    def parts(self, days):
        return ["a", "b"]

    def videos(self, part, days):
        yield {"external_id": f"{part}.mp4", "title": f"Hearing {part} {days}", "hearing_date": dt.datetime(2026, 12, 31), "arrival_at": dt.datetime(2027, 1, 1)}


def test_discovery_accepts_an_added_lane(spark, data_root):
    base = f"{data_root}/sf0.001"
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(Feed)
    counts = {(r.state, r.source): (r.discovered, r.new_videos) for r in jobs.discover_job(spark, base, adapters={("OH", "house"): "test_feed"}).collect()}
    assert counts[("OH", "house")] == (2, 2) and len(counts) > 1
    only = jobs.discover_job(spark, base, lanes=[("OH", "house")], adapters={("OH", "house"): "test_feed"}).collect()
    assert [(r.state, r.discovered) for r in only] == [("OH", 2)]
    with pytest.raises(ValueError, match="nowhere"):
        jobs.discover_job(spark, base, lanes=[("OH", "nowhere")])
