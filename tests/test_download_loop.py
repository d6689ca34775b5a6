"""The download step against a per-row Python version of its rules."""

import os
import re

import pytest

from docketflow.operators import media as M
from docketflow.operators import reports as R
from docketflow.plans import jobs
from docketflow.sources.tables import read_table

NETWORK = re.compile(r"(?i)(ECONNRESET|ETIMEDOUT|ENOTFOUND|ECONNREFUSED|EAI_AGAIN|fetch failed|socket hang up)")


def retryable(code, message):
    message = message or ""
    code = code or 0
    if code == 0:
        m = re.search(r"(?i)status ([0-9]+)", message)
        code = int(m.group(1)) if m and len(m.group(1)) < 10 else 0
    if code in (408, 425, 429, 499) or 500 <= code <= 599:
        return True
    if 400 <= code <= 499 or re.search(r"(?i)HTTP Error 40(0|1|3|4|10)", message):
        return False
    return bool(NETWORK.search(message))


def key_of(v):
    if v["hearing_date"] is None or v["slug"] is None:
        return None
    d = v["hearing_date"]
    return f"videos/{v['state']}/{v['source']}/{d.year:04d}/{d.month:02d}/{v['slug']}.mp4"


def expected(queue, catalog, probes, transfers):
    latest_probe = {}
    for p in probes:
        order = (p["probed_at"], not (p["status_code"] is not None and 200 <= p["status_code"] <= 299), p["error"] or "")
        if p["url"] not in latest_probe or order > latest_probe[p["url"]][0]:
            latest_probe[p["url"]] = (order, p)
    stored = {t["key"] for t in transfers if t["verdict"] == "valid"}
    latest_t = {}
    for t in transfers:
        order = (t["finished_at"], t["verdict"] != "valid", t["message"] or "")
        if t["video_id"] not in latest_t or order > latest_t[t["video_id"]][0]:
            latest_t[t["video_id"]] = (order, t)
    out = {}
    for q in queue:
        v = catalog.get(q["id"])
        status, retry, key, err = v["status"], v["retry_count"], v["s3_key"], v["last_error"]
        if status in ("pending", "failed") and retry is not None and retry < 5:
            route = "claim"
        elif key and status in ("downloaded", "transcribing", "completed"):
            route = "reuse"
        else:
            route = "skip"
        if route != "claim":
            out[q["id"]] = (route, "reused" if route == "reuse" else route, status, retry, key, err)
            continue
        status, err = "downloading", None
        url = v["original_video_url"] if v["original_video_url"] else v["video_page_url"]
        probe = latest_probe.get(url)
        failure = None
        if probe is None:
            outcome = "no_probe"
        else:
            p = probe[1]
            if not (p["status_code"] is not None and 200 <= p["status_code"] <= 299):
                why = p["error"] if p["error"] is not None else f"Pre-flight check failed: Source returned {p['status_code']}"
                failure = (p["status_code"], f"[{v['slug']}] Pre-flight check failed. URL unreachable: {why}")
            elif key_of(v) is not None and key_of(v) in stored:
                outcome, status, key = "downloaded", "downloaded", key_of(v)
            elif q["id"] in latest_t:
                t = latest_t[q["id"]][1]
                if t["verdict"] == "valid":
                    outcome, status, key = "downloaded", "downloaded", t["key"]
                else:
                    failure = (t["status_code"], t["message"])
            else:
                outcome = "no_transfer"
        if failure is not None:
            code, msg = failure
            msg = msg or ""
            err = msg if "Upload failed" in msg else f"[Upload failed] {msg}"
            if retryable(code, msg):
                status, retry = "failed", retry + 1
            else:
                status = "permanent_failure"
            outcome = status
        out[q["id"]] = (route, outcome, status, retry, key, err)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_download_step_matches_loop(spark, data_root, odd_dir, folder):
    base = odd_dir if folder == "odd" else os.path.join(data_root, folder)
    videos = read_table(spark, base, "videos")
    catalog = {r.id: r.asDict() for r in videos.dropDuplicates(["id"]).collect()}
    queue = [r.asDict() for r in R.work_queue(videos).collect()]
    probes = [r.asDict() for r in read_table(spark, base, "source_probes").collect()]
    transfers = [r.asDict() for r in M.transfer_validate(read_table(spark, base, "transfer_outcomes")).collect()]
    want = expected(queue, catalog, probes, transfers)
    got = {r.id: (r.route, r.outcome, r.status_after, r.retry_after, r.s3_key_after, r.last_error_after)
           for r in jobs.download_step_job(spark, base).collect()}
    assert got == want
