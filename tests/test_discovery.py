"""Discovery: archive anchors, listing page loop and stop rule, and the idempotent catalog merge."""

import datetime as dt
import json

from pyspark.sql import functions as F

from docketflow import schemas
from docketflow.operators import catalog as C
from docketflow.operators import discovery as D
from docketflow.sources import pages as P

UTC = dt.timezone.utc
FETCHED = dt.datetime(2025, 3, 6, 12, 0, tzinfo=UTC)

# A made-up archive page for the test: decoys in a script and a comment, mixed quoting,
# upper-case tags, nested tags and entities in link text, a blank anchor and a parameter.
PAGE = """<html><head><script>var a = '<a href="/VideoArchivePlayer?video=SCRIPT.mp4">March 1, 2025</a>';</script>
<style>a[href="/VideoArchivePlayer?video=STYLE.mp4"] {}</style></head><body>
<!-- <a href="/VideoArchivePlayer?video=COMMENT.mp4">March 2, 2025</a> -->
<a href="/">Home</a>
<a href="/VideoArchivePlayer?video=A.mp4">Wednesday, March 5, 2025</a>
<A HREF='/VideoArchivePlayer?video=B.mp4&amp;t=9'><span>Tuesday,&nbsp;March 4, 2025</span></A>
<a class=x href=/VideoArchivePlayer?video=C.mp4.x.mp4 target=_blank>  March 3, 2025 &ndash; &#65;  </a>
<a href="/VideoArchivePlayer?video=D.mp4">   </a>
<a href="/videoarchiveplayer?video=LOWER.mp4">March 5, 2025</a>
<a href="/VideoArchivePlayer?video=&t=1">March 5, 2025</a>
</body></html>"""


def archive(spark, rows):
    return spark.createDataFrame(rows, schemas.ARCHIVE_PAGES)


def test_archive_links(spark):
    pages = archive(spark, [("MI", "house", 1, FETCHED, 200, PAGE), ("MI", "house", 2, FETCHED, 404, PAGE),
                            ("MI", "house", 3, FETCHED, 200, "")])
    links = P.archive_links(pages).orderBy("position").collect()
    assert [(r.position, r.href, r.link_text) for r in links] == [
        (1, "/VideoArchivePlayer?video=A.mp4", "Wednesday, March 5, 2025"),
        (2, "/VideoArchivePlayer?video=B.mp4&t=9", "Tuesday,\xa0March 4, 2025".replace("\xa0", "\xa0")),
        (3, "/VideoArchivePlayer?video=C.mp4.x.mp4", "March 3, 2025 – A"),
        (5, "/VideoArchivePlayer?video=&t=1", "March 5, 2025"),
    ]
    vids = D.house_videos(P.archive_links(pages)).orderBy("position").collect()
    assert [(r.external_id, r.title) for r in vids] == [("A.mp4", "A"), ("B.mp4", "B"), ("C.mp4.x.mp4", "C.x.mp4")]
    assert vids[0].video_page_url == "https://mi-house.legis.example/VideoArchivePlayer?video=A.mp4"
    assert vids[0].original_video_url == "https://media.mi-house.legis.example/ArchiveVideoFiles/A.mp4"


def test_house_window_is_inclusive(spark):
    # Cutoff is 2025-03-05 12:00 for days=1; the midnight dates before it fall out.
    pages = archive(spark, [("MI", "house", 1, dt.datetime(2025, 3, 6, 0, 0, tzinfo=UTC), 200, PAGE)])
    got = [r.external_id for r in D.house_discovery(pages, 1).collect()]
    assert got == ["A.mp4"]


def listing_body(records):
    return json.dumps({"record": len(records), "allFiles": records})


def rec(i, date):
    return {"_id": f"{i:024x}", "date": date, "original_date": None, "user": "u",
            "metadata": {"filename": f"Hearing {i}.mp4", "description": "", "original filename": "", "duration": "1"}}


def listing(spark, pages):
    rows = [("MI", "senate", 9, p, FETCHED + dt.timedelta(seconds=p), status, body) for p, status, body in pages]
    return spark.createDataFrame(rows, schemas.LISTING_PAGES)


def test_page_loop(spark):
    # Made-up pages for the test, including an HTML error body and a truncated JSON body.
    ok = listing_body([rec(1, "2025-03-06T00:00:00Z")])
    pages = listing(spark, [(1, 200, ok), (2, 500, None), (3, 200, ok), (4, 200, "<html>"), (5, 200, '{"record":'),
                            (6, 200, ok)])
    kept = D.listing_page_limits(P.listing_pages_classified(pages)).filter("kept")
    assert sorted(r.page for r in kept.collect()) == [1, 3]


def test_empty_page_does_not_stop(spark):
    ok = listing_body([rec(1, "2025-03-06T00:00:00Z")])
    pages = listing(spark, [(1, 200, '{"record": 0}'), (2, 200, '{"record": 0, "allFiles": []}'), (3, 500, None),
                            (4, 200, ok), (21, 200, ok)])
    classified = P.listing_pages_classified(pages)
    kept = D.listing_page_limits(classified).filter("kept")
    assert sorted((r.page, r.n_records) for r in kept.collect()) == [(1, 0), (2, 0), (4, 1)]


def test_stop_rule(spark):
    # Cutoff = first fetch (page 1) minus one day = 2025-03-05 12:00:01.
    cut = "2025-03-05T12:00:01Z"
    records = [rec(1, "2025-03-06T00:00:00Z"), rec(2, "not a date"), rec(3, cut), rec(4, "2025-03-06T01:00:00Z"),
               rec(5, "2025-01-01T00:00:00Z"), rec(6, "2025-03-06T02:00:00Z")]
    pages = listing(spark, [(1, 200, listing_body(records)), (2, 200, listing_body([rec(7, "2025-03-06T03:00:00Z")]))])
    got = sorted((r.page, r.position) for r in D.senate_discovery(pages, 1).collect())
    assert got == [(1, 1), (1, 4)]


def test_senate_titles(spark):
    r1 = rec(1, "2025-03-06T00:00:00Z")
    r1["metadata"]["filename"] = ""
    r1["_id"] = "0000000000000000abc123"
    r2 = {"_id": "x2", "date": "", "original_date": "2025-03-06T00:00:00Z"}
    body = json.dumps({"record": 3, "allFiles": [r1, r2, 5, {"_id": ""}]})
    recs = P.listing_records(P.listing_pages_classified(listing(spark, [(1, 200, body)])))
    assert recs.count() == 4
    vids = {r.external_id: r for r in D.senate_videos(recs).collect()}
    assert vids["0000000000000000abc123"].title == "Senate abc123"
    assert vids["x2"].title == "Senate x2"
    assert vids["x2"].hearing_date == dt.datetime(2025, 3, 6)


def video(**kw):
    base = dict(id="v1", state="MI", source="house", external_id="A.mp4", slug="mi-house-a-2025-03-05", title="A",
                hearing_date=dt.datetime(2025, 3, 5, tzinfo=UTC), video_page_url="p", original_video_url="o",
                s3_key=None, status="completed", retry_count=2, last_error=None,
                created_at=dt.datetime(2025, 1, 1, tzinfo=UTC), updated_at=dt.datetime(2025, 1, 2, tzinfo=UTC))
    base.update(kw)
    return base


def batch_row(external_id, slug, title, day, position, snapshot=1):
    return dict(state="MI", source="house", external_id=external_id, slug=slug, title=title,
                hearing_date=dt.datetime(2025, 3, day, tzinfo=UTC), video_page_url="p2", original_video_url="o2",
                arrival_at=FETCHED, snapshot_id=snapshot, page=1, position=position)


def test_merge_updates_only_names_and_is_idempotent(spark):
    videos = spark.createDataFrame([video(), video(id="v2", external_id="Z", slug="taken")], schemas.VIDEOS)
    batch = spark.createDataFrame([
        batch_row("A.mp4", "mi-house-renamed-2025-03-07", "Renamed", 7, 1),
        batch_row("N1", "mi-house-n-2025-03-01", "N", 1, 2),
        batch_row("N1", "mi-house-n2-2025-03-02", "N2", 2, 3),
        batch_row("N3", "taken", "T", 3, 4),
        batch_row("N4", "mi-house-n2-2025-03-02", "dup", 4, 5),
    ], schemas.DISCOVERED)
    m = C.merge_discovered(videos, batch, "2027-01-01 00:00:00")
    got = {r.external_id: r for r in m.catalog.collect()}
    a = got["A.mp4"]
    assert (a.title, a.slug, a.status, a.retry_count) == ("Renamed", "mi-house-renamed-2025-03-07", "completed", 2)
    assert a.hearing_date == dt.datetime(2025, 3, 5)
    n1 = got["N1"]
    assert (n1.title, n1.slug, n1.status, n1.retry_count) == ("N2", "mi-house-n2-2025-03-02", "pending", 0)
    assert n1.hearing_date == dt.datetime(2025, 3, 1)
    assert "N3" not in got and "N4" not in got
    rejects = {r.external_id: (r.reason, r.owner_id) for r in m.rejects.collect()}
    assert rejects == {"N3": ("owned", "v2"), "N4": ("earlier_arrival", None)}
    again = C.merge_discovered(m.catalog, batch, "2027-01-01 00:00:00").catalog
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, m.catalog.collect()), key=str)


def test_discovery_counts_on_tables(spark, data_root):
    from docketflow.plans import jobs

    counts = jobs.discover_job(spark, f"{data_root}/sf0.01")
    total = counts.agg(F.sum("discovered")).first()[0]
    assert total == jobs.house_discovery_job(spark, f"{data_root}/sf0.01").count() + jobs.senate_discovery_job(
        spark, f"{data_root}/sf0.01").count()
