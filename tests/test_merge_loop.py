"""The catalog merge against a plain Python merge of the same discovered batch."""

import datetime as dt
import os

import pytest

from docketflow.operators import catalog as C
from docketflow.operators import discovery as D
from docketflow.sources.tables import read_table

AS_OF = "2027-01-01 00:00:00"
KEY = ("state", "source", "external_id")
NAMES = ("slug", "title", "video_page_url", "original_video_url")


def loop_merge(catalog_rows, batch_rows):
    catalog = {r["id"]: r for r in catalog_rows}
    order = sorted(batch_rows, key=lambda r: (r["arrival_at"], r["snapshot_id"], r["page"], r["position"]))
    keys = {}
    for i, r in enumerate(order):
        k = tuple(r[c] for c in KEY)
        if k not in keys:
            keys[k] = {"first": i, "hearing_date": r["hearing_date"]}
        keys[k].update({c: r[c] for c in NAMES})
    own = {}
    for v in catalog.values():
        own.setdefault(tuple(v[c] for c in KEY), []).append(v)
    holders = {}
    for v in catalog.values():
        holders.setdefault(v["slug"], set()).add(v["id"])
    rejects = {}
    for k, info in keys.items():
        mine = own.get(k, [])
        if info["slug"] in {v["slug"] for v in mine}:
            continue
        others = holders.get(info["slug"], set()) - {v["id"] for v in mine}
        if others:
            rejects[k] = ("owned", min(others))
    by_slug = {}
    for k, info in keys.items():
        if k not in rejects:
            by_slug.setdefault(info["slug"], []).append(k)
    for slug, ks in by_slug.items():
        first = min(ks, key=lambda k: keys[k]["first"])
        for k in ks:
            mine = own.get(k, [])
            if k != first and info_slug_not_own(keys[k], mine):
                rejects[k] = ("earlier_arrival", None)
    result = {}
    for v in catalog.values():
        k = tuple(v[c] for c in KEY)
        row = dict(v)
        if k in keys and k not in rejects:
            row.update({c: keys[k][c] for c in NAMES})
            row["updated_at"] = "as_of"
        result[v["id"]] = row
    inserted = {k: info for k, info in keys.items() if k not in rejects and k not in own}
    return result, inserted, rejects


def info_slug_not_own(info, mine):
    return info["slug"] not in {v["slug"] for v in mine}


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_merge_matches_loop(spark, data_root, odd_dir, folder):
    base = odd_dir if folder == "odd" else os.path.join(data_root, folder)
    videos = read_table(spark, base, "videos")
    batch = D.discovered_batch(read_table(spark, base, "archive_pages"), read_table(spark, base, "listing_pages"), 1)
    batch_rows = [r.asDict() for r in batch.collect()]
    catalog_rows = [r.asDict() for r in videos.dropDuplicates(["id"]).collect()]
    want, inserted, want_rejects = loop_merge(catalog_rows, batch_rows)
    merge = C.merge_discovered(videos, batch, AS_OF)
    got_rejects = {tuple(r[c] for c in KEY): (r.reason, r.owner_id) for r in merge.rejects.collect()}
    assert got_rejects == want_rejects
    as_of = dt.datetime(2027, 1, 1)
    got = {r.id: r.asDict() for r in merge.catalog.collect()}
    for vid, row in want.items():
        g = got[vid]
        assert tuple(g[c] for c in NAMES) == tuple(row[c] for c in NAMES)
        assert g["hearing_date"] == row["hearing_date"] and g["status"] == row["status"]
        assert g["updated_at"] == (as_of if row["updated_at"] == "as_of" else row["updated_at"])
    new = {tuple(r[c] for c in KEY): r for r in got.values() if r["id"] not in want}
    assert set(new) == set(inserted)
    for k, r in new.items():
        assert (r["slug"], r["title"], r["hearing_date"], r["status"], r["retry_count"]) == (
            inserted[k]["slug"], inserted[k]["title"], inserted[k]["hearing_date"], "pending", 0)


def test_discover_counts_match_loop(spark, data_root):
    from docketflow.plans import jobs

    base = os.path.join(data_root, "sf0.01")
    videos = read_table(spark, base, "videos")
    archive, listing = read_table(spark, base, "archive_pages"), read_table(spark, base, "listing_pages")
    batch_rows = [r.asDict() for r in D.discovered_batch(archive, listing, 1).collect()]
    catalog_rows = [r.asDict() for r in videos.dropDuplicates(["id"]).collect()]
    want, inserted, rejects = loop_merge(catalog_rows, batch_rows)
    keys = {tuple(r[c] for c in KEY) for r in batch_rows}
    updated_ids = {vid for vid, row in want.items() if row["updated_at"] == "as_of"}
    failed = {}
    for r in archive.collect():
        if r.http_status is None or not 200 <= r.http_status <= 299 or not r.html:
            failed[(r.state, r.source)] = failed.get((r.state, r.source), 0) + 1
    from docketflow.sources import pages as P

    for r in P.listing_pages_classified(listing).filter("outcome = 'failed'").collect():
        failed[(r.state, r.source)] = failed.get((r.state, r.source), 0) + 1
    lanes = {(r.state, r.source) for r in archive.select("state", "source").union(listing.select("state", "source")).collect()}
    expected = {}
    for lane in lanes:
        expected[lane] = (
            sum(1 for r in batch_rows if (r["state"], r["source"]) == lane),
            sum(1 for k in inserted if k[:2] == lane),
            sum(1 for vid in updated_ids if (want[vid]["state"], want[vid]["source"]) == lane),
            sum(1 for k in rejects if k[:2] == lane),
            failed.get(lane, 0),
        )
    got = {(r.state, r.source): (r.discovered, r.new_videos, r.updated_videos, r.rejected, r.failed_pages)
           for r in jobs.discover_job(spark, base).collect()}
    assert got == expected
    assert keys >= set(inserted)
