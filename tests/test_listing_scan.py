"""The listing scan and the catalog merge against plain Python loops over the landed tables."""

import datetime as dt
import json
import os

import duckdb
import pytest

from docketflow.functions.text import _accent_table
from docketflow.plans import jobs

UTC = dt.timezone.utc


def parse_iso(text):
    if text is None or text == "":
        return None
    try:
        return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(UTC)
    except ValueError:
        return None


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def scan(rows, days=1):
    """Loop form of the scan: page loop with stop at two failures in a row, then the date stop rule."""
    snaps = {}
    for state, source, sid, page, fetched, status, body in rows:
        snaps.setdefault(sid, {})[page] = (state, source, fetched, status, body)
    out = []
    for sid, pages in snaps.items():
        start = min(p[2] for p in pages.values())
        cutoff = start - dt.timedelta(days=days)
        failed_pages, stopped, records = set(), False, []
        for page in sorted(pages):
            if not 1 <= page <= 20:
                continue
            state, source, _, status, body = pages[page]
            try:
                doc = json.loads(body, parse_float=str, parse_int=str) if body is not None else None
            except ValueError:
                doc = None
            failed = status is None or not 200 <= status <= 299 or not isinstance(doc, dict)
            if failed and page - 1 in failed_pages:
                stopped = True
            if stopped:
                break
            if failed:
                failed_pages.add(page)
            if failed:
                continue
            for pos, rec in enumerate(doc.get("allFiles") or [], start=1):
                records.append((state, source, page, pos, rec if isinstance(rec, dict) else {}))
        for state, source, page, pos, rec in records:
            date, orig = as_text(rec.get("date")), as_text(rec.get("original_date"))
            when = parse_iso(date if date not in (None, "") else orig)
            if when is not None and when < cutoff:
                break
            if when is None or when <= cutoff:
                continue
            rid = as_text(rec.get("_id"))
            if rid:
                out.append((sid, page, pos, rid, when.replace(tzinfo=None)))
    return out


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_senate_discovery_matches_loop(spark, data_root, odd_dir, folder):
    base = odd_dir if folder == "odd" else os.path.join(data_root, folder)
    rows = duckdb.sql(
        f"SELECT state, source, snapshot_id, page, fetched_at, http_status, body "
        f"FROM read_parquet('{base}/listing_pages.parquet')"
    ).fetchall()
    want = sorted(scan(rows))
    got = sorted((r.snapshot_id, r.page, r.position, r.external_id, r.hearing_date)
                 for r in jobs.senate_discovery_job(spark, base).collect())
    assert got == want


def test_accent_table_follows_unicode_decomposition():
    src, dst = _accent_table()
    pairs = dict(zip(src, dst))
    assert pairs["é"] == "e" and pairs["Ç"] == "c" and pairs["ñ"] == "n"
    assert "ß" not in pairs and "ø" not in pairs
    assert len(src) == len(dst) > 400


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_page_failures_match_loop(spark, data_root, odd_dir, folder):
    base = odd_dir if folder == "odd" else os.path.join(data_root, folder)
    rows = duckdb.sql(
        f"SELECT state, source, snapshot_id, page, http_status, body FROM read_parquet('{base}/listing_pages.parquet')"
    ).fetchall()
    snaps = {}
    for state, source, sid, page, status, body in rows:
        try:
            doc = json.loads(body, parse_float=str, parse_int=str) if body is not None else None
        except ValueError:
            doc = None
        failed = status is None or not 200 <= status <= 299 or not isinstance(doc, dict)
        empty = not failed and not (doc.get("allFiles") or [])
        snaps.setdefault(sid, {"lane": (state, source), "pages": {}})["pages"][page] = (failed, empty, status)
    want = {}
    for sid, info in snaps.items():
        pages = info["pages"]
        stopped = any(pages[p][0] and p > 1 and p - 1 in pages and pages[p - 1][0] for p in pages if 1 <= p <= 20)
        failed = [p for p, v in pages.items() if v[0]]
        want[sid] = (*info["lane"], len(pages), len(failed), sum(1 for v in pages.values() if v[1]), stopped,
                     min(failed) if failed else None, sorted({pages[p][2] for p in failed}))
    got = {r.snapshot_id: (r.state, r.source, r.pages, r.failed_pages, r.empty_pages, r.stopped, r.first_failed_page,
                           list(r.statuses)) for r in jobs.listing_page_failures_job(spark, base).collect()}
    assert got == want
