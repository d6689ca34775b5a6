"""The word index and scheduled runs against plain Python and the rules that their counts follow."""

import re
import unicodedata
from collections import defaultdict
from datetime import datetime

import pytest

from docketflow import schemas
from docketflow.operators.catalog import apply_changes
from docketflow.operators.publishing import phrase_search, transcript_index
from docketflow.operators.upkeep import catalog_repair, retranscription, taken_down
from docketflow.plans import jobs, upkeep_jobs
from docketflow.plans.scheduled import scheduled_runs_job
from docketflow.session import DEFAULT_AS_OF
from docketflow.sources.pages import listing_pages_classified
from docketflow.sources.tables import Tables, read_table


def plain_index(hearings):
    places = defaultdict(list)
    for row in hearings:
        kept = "".join(c if unicodedata.category(c)[0] in "LMN" else " " for c in row.text)
        for place, term in enumerate(re.findall("[^ ]+", kept), 1):
            places[term.lower(), row.id].append(place)
    return {k: (len(v), v) for k, v in places.items()}


def test_index_equals_a_plain_loop(spark, data_root):
    made_up = [("a", "Water, WATER! It's 5"), ("b", ""), ("c", "... --"), ("d", "café café 中文 x_y ½")]
    rows = spark.createDataFrame(made_up, "id string, text string")
    for hearings, index in (
        (rows, transcript_index(rows)),
        (upkeep_jobs.hearing_export_job(spark, f"{data_root}/sf0.001"), upkeep_jobs.transcript_index_job(spark, f"{data_root}/sf0.001")),
    ):
        found = {(r.term, r.id): (r.occurrences, r.positions) for r in index.collect()}
        assert found == plain_index(hearings.collect())
    assert {r.term for r in transcript_index(rows).where("id = 'a'").collect()} == {"water", "it", "s", "5"}


def test_repairing_a_repaired_catalog_finds_nothing(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.01")
    repaired = catalog_repair(t.videos, t.transcripts, t.transfer_outcomes, DEFAULT_AS_OF).cache()
    assert repaired.count() > 0
    assert catalog_repair(repaired.select(*t.videos.columns), t.transcripts, t.transfer_outcomes, DEFAULT_AS_OF).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_scheduled_runs_close_every_lane(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    rows = scheduled_runs_job(spark, base).collect()
    t = Tables(spark, base)
    lanes = {tuple(r) for x in (t.videos, t.archive_pages, t.listing_pages) for r in x.select("state", "source").distinct().collect()}
    assert {(r.state, r.source) for r in rows} == lanes and len(rows) == len(lanes)
    for r in rows:
        assert r.processed + r.failed == r.queued
        assert (r.status == "failed") == (r.error_summary is not None)
        assert r.status != "failed" or r.discovered == r.queued == 0
        assert r.status == "failed" or (r.status == "completed_with_errors") == (r.failed > 0)


def test_a_named_lane_without_pages_fails_alone(spark, data_root):
    rows = scheduled_runs_job(spark, f"{data_root}/sf0.001", [("ZZ", "nowhere"), ("ZZ", "nowhere")]).collect()
    assert [(r.state, r.status, r.queued, r.error_summary) for r in rows] == [("ZZ", "failed", 0, "no landed page")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_source_yield_equals_a_plain_count(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    loaded = {}
    for r in read_table(spark, base, "archive_pages").collect():
        if r.http_status is not None and 200 <= r.http_status <= 299 and r.html:
            loaded[r.state, r.source, "archive", r.snapshot_id] = r.fetched_at
    times = {}
    pages = listing_pages_classified(read_table(spark, base, "listing_pages"))
    for r in pages.select("state", "source", "snapshot_id", "fetched_at", "outcome").collect():
        times.setdefault((r.state, r.source, "listing", r.snapshot_id), []).append((r.fetched_at, r.outcome != "failed"))
    loaded |= {k: min(at for at, _ in v) for k, v in times.items() if any(ok for _, ok in v)}
    found = {}
    for kind, job in (("archive", jobs.house_videos_job), ("listing", jobs.senate_videos_job)):
        for r in job(spark, base).collect():
            dates = found.setdefault((kind, r.snapshot_id), {})
            dates[r.external_id] = dates.get(r.external_id) or r.hearing_date
    lanes = {}
    for (state, source, kind, snapshot), at in loaded.items():
        dates = found.get((kind, snapshot), {})
        lanes.setdefault((state, source, kind), []).append((at, snapshot, len(dates), sum(d is not None for d in dates.values())))
    want = set()
    for lane, rows in lanes.items():
        rows.sort()
        barren = next((i for i, r in enumerate(reversed(rows)) if r[3]), len(rows))
        want.add((*lane, len(rows), rows[-1][0], *rows[-1][2:], rows[-2][3] if len(rows) > 1 else None, barren, 0 < barren < len(rows)))
    assert {tuple(r) for r in upkeep_jobs.source_yield_job(spark, base).collect()} == want


def terms(text):
    """Every term with the places in the text where it starts and ends."""
    kept = "".join(c if unicodedata.category(c)[0] in "LMN" else " " for c in text)
    return [(m[0].lower(), m.start(), m.end()) for m in re.finditer("[^ ]+", kept)]


def plain_search(hearings, phrases):
    found = {}
    for phrase in phrases:
        wanted = [t for t, *_ in terms(phrase)]
        for row in hearings:
            said = terms(row.text)
            places = [i for i in range(len(said)) if wanted and [t for t, *_ in said[i : i + len(wanted)]] == wanted]
            if places:
                first, last = max(places[0] - 8, 0), min(places[0] + len(wanted) + 7, len(said) - 1)
                found[phrase, row.id] = (len(places), places[0] + 1, row.text[said[first][1] : said[last][2]])
    return found


def test_phrases_are_found_like_in_a_plain_loop(spark, data_root):
    # Made-up texts: overlapping places, a phrase across lines, punctuation at both ends, parts of words, no words.
    texts = ["Yes, yes. Yes", "(one) two three four five six seven eight nine... ten WATER\npermit! a b c d e f g h i j", "waters permit", "", "-- !", "Straße; STRASSE"]
    made_up = spark.createDataFrame([(str(i), "MI", "house", None, x) for i, x in enumerate(texts)], "id string, state string, source string, hearing_day date, text string")
    phrases = ["yes yes", "water permit", "Water, permit", "Straße", "straße", "", "?!", "yes yes", "eight nine ten water permit a b"]
    stored = upkeep_jobs.hearing_export_job(spark, f"{data_root}/sf0.01")
    for hearings, watched in ((made_up, phrases), (stored, [*upkeep_jobs.WATCHED_PHRASES, "the", "to to"])):
        rows = phrase_search(hearings, watched).collect()
        found = {(r.phrase, r.id): (r.occurrences, r.first_position, r.excerpt) for r in rows}
        assert len(found) == len(rows) > 0
        assert found == plain_search(hearings.collect(), watched)
    assert phrase_search(made_up, []).count() == 0


def test_a_recording_counts_as_transcribed_by_its_words_a_minute(spark):
    # Made-up replies: a length that is text, none at all, one of zero, and two transcripts of one video.
    cases = {
        "sparse": [("one two", '{"metadata": {"duration": 180.5}}')], "dense": [("one two three", '{"metadata": {"duration": 180}}')],
        "text": [("one", '{"metadata": {"duration": "9000"}}')], "none": [("one", None)], "zero": [("one", '{"metadata": {"duration": 0}}')],
        "blank": [(" ...", None)], "null": [(None, "no JSON")], "both": [("", None), ("one", "{}")],
    }
    rows = [(f"{v}{i}", v, text, reply) for v, x in cases.items() for i, (text, reply) in enumerate(x)]
    transcripts = spark.createDataFrame(rows, "id string, video_id string, text string, raw_json string")
    videos = spark.createDataFrame([{"id": v, "status": "completed", "retry_count": 0} for v in cases], schemas.VIDEOS)
    outcomes = spark.createDataFrame([], schemas.TABLES["transfer_outcomes"])
    found = {r.id: (r.words, r.status, r.retry_count) for r in retranscription(videos, transcripts, outcomes, DEFAULT_AS_OF).collect()}
    assert found == {"sparse": (2, "pending", 1), "blank": (0, "pending", 1), "null": (0, "pending", 1)}


def test_what_became_of_hearings_that_the_archive_dropped(spark):
    # Made-up pages: the current one is the third, since the fourth lists nothing; another lane still lists a dropped id.
    def page(*ids):
        return "".join(f'<a href="/VideoArchivePlayer?video={x}">Monday, March 3, 2025</a>' for x in ids)

    listed = [("house", 1, page("a", "b", "c", "d")), ("house", 2, page("a", "b", "c")), ("house", 3, page("a")), ("house", 4, "<p>None</p>"), ("joint", 5, page("b"))]
    pages = [
        {"state": "MI", "source": lane, "snapshot_id": n, "fetched_at": datetime(2025, 3, n), "http_status": 200, "html": html} for lane, n, html in listed
    ]
    videos = [
        {"id": f"{lane}-{x}", "state": "MI", "source": lane, "external_id": x, "slug": x, "status": "pending", "original_video_url": f"https://media.example/{x}", "s3_key": x}
        for lane in ("house", "joint") for x in "abcde"
    ]
    stored = {"video_id": "house-b", "key": "b", "bytes": 6_000_000, "exit_code": 0, "timed_out": False, "finished_at": datetime(2025, 3, 1)}
    probe = {"url": "https://media.example/c", "status_code": 404, "probed_at": datetime(2025, 3, 1)}
    tables = {"videos": videos + videos[:2], "archive_pages": pages, "source_probes": [probe], "transfer_outcomes": [stored]}
    rows = taken_down(*[spark.createDataFrame(x, schemas.TABLES[name]) for name, x in tables.items()]).collect()
    assert sorted((r.id, r.last_seen_at.day, r.media_key, r.reachable, r.fate) for r in rows) == [
        ("house-b", 2, "b", None, "stored"), ("house-c", 2, None, False, "unreachable"), ("house-d", 1, None, None, "at_risk"),
    ]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_taken_down_equals_a_plain_loop(spark, data_root, folder):
    t = Tables(spark, f"{data_root}/{folder}")
    pages = {r.snapshot_id: ((r.state, r.source), (r.fetched_at, r.snapshot_id)) for r in t.archive_pages.drop("html").collect()}
    listed, seen = defaultdict(set), {}
    for r in jobs.house_videos_job(spark, f"{data_root}/{folder}").collect():
        lane, page = pages[r.snapshot_id]
        listed[lane].add(page)
        seen[lane, r.external_id] = max(seen.get((lane, r.external_id), page), page)
    want = set()
    for v in t.videos.distinct().collect():
        last = seen.get(((v.state, v.source), v.external_id))
        if last and last < max(listed[v.state, v.source]):
            want.add((v.id, v.external_id, last[0]))
    rows = upkeep_jobs.taken_down_job(spark, f"{data_root}/{folder}").collect()
    assert {(r.id, r.external_id, r.last_seen_at) for r in rows} == want
    for r in rows:
        assert r.fate == ("stored" if r.media_key else "unreachable" if r.reachable is False else "at_risk")
