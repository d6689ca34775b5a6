"""The transcript merge against a plain Python version over the recorded replies."""

import datetime as dt
import json
import os

import pytest

from docketflow.plans import jobs
from docketflow.sources.tables import read_table


def read_reply(raw):
    try:
        doc = json.loads(raw)
    except ValueError:
        return None, None
    if not isinstance(doc, dict):
        return None, None
    results = doc.get("results")
    channels = results.get("channels") if isinstance(results, dict) else None
    channel = channels[0] if isinstance(channels, list) and channels else None
    if not isinstance(channel, dict):
        return "", "en"
    alts = channel.get("alternatives")
    alt = alts[0] if isinstance(alts, list) and alts else None
    text = alt.get("transcript") if isinstance(alt, dict) else None
    lang = channel.get("detected_language")
    return (text if isinstance(text, str) else ""), (lang if isinstance(lang, str) else "en")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_transcript_upsert_matches_loop(spark, data_root, odd_dir, folder):
    base = odd_dir if folder == "odd" else os.path.join(data_root, folder)
    known = {r.id for r in read_table(spark, base, "videos").select("id").collect()}
    best = {}
    for r in read_table(spark, base, "provider_responses").collect():
        ok = (r.status_code is None or 200 <= r.status_code <= 299) and r.error is None and r.raw_json is not None
        if not ok or r.video_id not in known:
            continue
        order = (r.received_at, r.raw_json, r.provider)
        if r.video_id not in best or order > best[r.video_id][0]:
            best[r.video_id] = (order, r)
    as_of = dt.datetime(2027, 1, 1)
    want_existing, seen = {}, set()
    for t in read_table(spark, base, "transcripts").collect():
        if t.video_id in best:
            r = best[t.video_id][1]
            text, lang = read_reply(r.raw_json)
            want_existing[t.id] = (t.video_id, text, r.raw_json, r.provider, lang, as_of)
            seen.add(t.video_id)
        else:
            want_existing[t.id] = (t.video_id, t.text, t.raw_json, t.provider, t.language, t.created_at)
    want_new = {}
    for vid, (_, r) in best.items():
        if vid not in seen:
            text, lang = read_reply(r.raw_json)
            want_new[vid] = (vid, text, r.raw_json, r.provider, lang, as_of)
    got = jobs.transcript_upsert_job(spark, base).collect()
    got_existing = {r.id: (r.video_id, r.text, r.raw_json, r.provider, r.language, r.created_at)
                    for r in got if r.id in want_existing}
    got_new = {r.video_id: (r.video_id, r.text, r.raw_json, r.provider, r.language, r.created_at)
               for r in got if r.id not in want_existing}
    assert got_existing == want_existing
    assert got_new == want_new
    assert len(got) == len(want_existing) + len(want_new)
