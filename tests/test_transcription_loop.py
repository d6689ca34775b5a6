"""The transcription step against a per-row Python version of its rules."""

import json
import os

import pytest

from docketflow.operators import reports as R
from docketflow.plans import jobs
from docketflow.sources.tables import read_table
from tests.test_download_loop import retryable

JS_SPACE = "\t\n\x0b\x0c\r \xa0 " + "".join(chr(c) for c in range(0x2000, 0x200B)) + "    　﻿"
ACTIVE = ("pending", "downloading", "downloaded", "transcribing")


def extract(reply):
    """(is_error, error_message) of a reply, as transcript_extract reads it."""
    code, raw, err = reply["status_code"], reply["raw_json"], reply["error"]
    try:
        doc = json.loads(raw) if raw is not None else None
    except ValueError:
        doc = None
    bad = (code is not None and not 200 <= code <= 299) or err is not None or raw is None or not isinstance(doc, dict)
    return bad, (err if err is not None else "invalid response") if bad else None


def fail(row, context, code, message):
    status, retry = row
    if status not in ACTIVE or retry is None or retry >= 5:
        return row, None
    msg = message or ""
    err = msg if context in msg else f"[{context}] {msg}"
    return (("failed", retry + 1) if retryable(code, msg) else ("permanent_failure", retry)), err


def expected(queue, catalog, transcripts, replies, providers=("voxline",)):
    with_text = {t["video_id"] for t in transcripts if t["text"] is not None and t["text"].strip(JS_SPACE)}
    latest = {}
    for r in replies:
        is_err, msg = extract(r)
        code = r["status_code"]
        if r["provider"] not in providers:
            is_err, msg, code = True, "unknown provider", None
        order = (r["received_at"], is_err)
        if r["video_id"] not in latest or order > latest[r["video_id"]][0]:
            latest[r["video_id"]] = (order, is_err, msg, code)
    out = {}
    for q in queue:
        v = catalog[q["id"]]
        loc, status, retry, err = v["s3_key"], v["status"], v["retry_count"], v["last_error"]
        if not loc:
            route = "error"
        elif status not in ("downloaded", "failed") or retry is None or retry >= 5:
            route = "skip"
        elif q["id"] in with_text:
            route = "complete"
        else:
            route = "transcribe"
        outcome = route
        if route == "error" and status not in ("downloaded", "transcribing"):
            outcome = "not_downloaded"
        elif route == "error":
            (status, retry), new_err = fail((status, retry), "Pre-flight Check", None, "Valid presigned S3 URL is required.")
            err = new_err if new_err is not None else err
        elif route == "complete":
            status, err = "completed", None
        elif route == "transcribe":
            status, err = "transcribing", None
            reply = latest.get(q["id"])
            if reply is None:
                outcome = "no_reply"
            elif not reply[1]:
                status, err, outcome = "completed", None, "saved"
            else:
                (status, retry), err = fail((status, retry), "Transcription Step", reply[3], reply[2])
                outcome = status
        out[q["id"]] = (route, outcome, status, retry, err)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_transcription_step_matches_loop(spark, data_root, odd_dir, folder):
    base = odd_dir if folder == "odd" else os.path.join(data_root, folder)
    videos = read_table(spark, base, "videos")
    catalog = {r.id: r.asDict() for r in videos.dropDuplicates(["id"]).collect()}
    queue = [r.asDict() for r in R.work_queue(videos).collect()]
    transcripts = [r.asDict() for r in read_table(spark, base, "transcripts").collect()]
    replies = [r.asDict() for r in read_table(spark, base, "provider_responses").collect()]
    want = expected(queue, catalog, transcripts, replies)
    got = {r.id: (r.route, r.outcome, r.status_after, r.retry_after, r.last_error_after)
           for r in jobs.transcription_step_job(spark, base).collect()}
    assert got == want
