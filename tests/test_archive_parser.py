"""The anchor parser agrees with Python's HTML parser on every landed archive page."""

import os
from html.parser import HTMLParser

import duckdb
import pytest

from docketflow.plans import jobs

# JavaScript's whitespace set, which the link text is trimmed of.
JS_SPACE = "\t\n\x0b\x0c\r \xa0 " + "".join(chr(c) for c in range(0x2000, 0x200B)) + "    　﻿"
MARKER = "/VideoArchivePlayer?video="


class _Anchors(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found, self.current, self.hidden = [], None, 0

    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style"):
            self.hidden += 1
        if tag == "a" and not self.hidden:
            self.current = [dict(attrs).get("href") or "", []]

    def handle_endtag(self, tag):
        if tag in ("script", "style"):
            self.hidden = max(0, self.hidden - 1)
        if tag == "a" and self.current is not None:
            self.found.append((self.current[0], "".join(self.current[1])))
            self.current = None

    def handle_data(self, data):
        if self.current is not None:
            self.current[1].append(data)


def reference_links(html):
    p = _Anchors()
    p.feed(html)
    p.close()
    out, pos = [], 0
    for href, text in p.found:
        if MARKER in href:
            pos += 1
            if text.strip(JS_SPACE):
                out.append((pos, href, text.strip(JS_SPACE)))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_anchor_parser_matches_html_parser(spark, data_root, odd_dir, folder):
    base = odd_dir if folder == "odd" else os.path.join(data_root, folder)
    want = set()
    pages = duckdb.sql(f"SELECT snapshot_id, http_status, html FROM read_parquet('{base}/archive_pages.parquet')")
    for sid, status, html in pages.fetchall():
        if status is not None and 200 <= status <= 299 and html:
            want |= {(sid, *link) for link in reference_links(html)}
    got = {(r.snapshot_id, r.position, r.href, r.link_text) for r in jobs.archive_links_job(spark, base).collect()}
    assert got == want
