"""The corpus jobs on small tables, against plain Python."""

import base64
import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from docketflow.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def read(spark, folder, name):
    return queries.table(spark, folder, name).collect()


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_urls_follow_the_most_specific_rule(spark, folder):
    found = queries.url_filter_job(spark, folder).collect()
    urls = {r.page_id: r.url for r in read(spark, folder, "pages")}
    assert len(found) == len(read(spark, folder, "pages"))
    for r in found:
        m = re.search(r"://([^/?#]*)([^?#]*)", urls[r.page_id] or "", re.S)
        host, path = (m[1].translate({c: c + 32 for c in range(65, 91)}), m[2]) if m else ("", "")
        fits = [x for x in queries.URL_RULES if f".{host}".endswith("." + x.partition("/")[0]) and path.startswith("/" + x.partition("/")[2])]
        rule = max(fits, key=len, default=None)
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == queries.URL_RULES[rule] if rule else r.verdict in ("allow", "block")


def test_archives_list_each_page_with_its_digest(spark, folder):
    pages = [(r.page_id, (r.html or "").encode()) for r in read(spark, folder, "pages")]
    first = {}
    for page, payload in sorted(pages):
        first.setdefault(payload, page)
    want = Counter()
    for page, payload in pages:
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        original = first[payload]
        want[page, len(payload), digest, "revisit" if original != page else "response", original if original != page else None] += 1
    found = Counter((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in queries.warc_job(spark, folder).collect())
    assert found == want


def test_token_files_cover_the_corpus_in_order(spark, small_dir):
    tokenizer = Tokenizer.from_str(queries.tokenizer_file())
    start, want = 0, {}
    for r in sorted(read(spark, small_dir, "documents"), key=lambda r: r.doc_id):
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, queries.END_ID]
        want[r.doc_id] = (start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids)))
        start += len(ids)
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in queries.token_files_job(spark, small_dir).collect()} == want


def test_toxic_documents_are_found_among_those_held_out(spark, data_root):
    folder = f"{data_root}/sf0.01"
    toxic = {r.doc_id: r.toxic for r in read(spark, folder, "labels")}
    right = defaultdict(list)
    for r in queries.toxicity_job(spark, folder).collect():
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7)
        if r.held_out and toxic.get(r.doc_id) is not None:
            right[toxic[r.doc_id]].append(r.predicted == toxic[r.doc_id])
    # A few dozen toxic texts to learn from; ten times as many find 87%.
    assert sum(right[1]) >= 0.75 * len(right[1]) > 0
    assert sum(right[0]) >= 0.98 * len(right[0]) > 0


def test_quality_and_mixing_count_words_alike(spark, small_dir):
    sizes = {r.doc_id: len(WORD.findall(r.text or "")) for r in read(spark, small_dir, "documents")}
    sources = Counter()
    for r in read(spark, small_dir, "documents"):
        sources[r.source] += sizes[r.doc_id]
    judged = queries.quality_job(spark, small_dir).collect()
    assert {r.doc_id: r.n_words for r in judged} == sizes
    assert all(r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words) and not (r.base_failed and r.kept) for r in judged)
    mixed = queries.mixing_job(spark, small_dir).collect()
    assert {r.doc_id: r.size for r in mixed} == sizes
    assert {r.source_size for r in mixed} == set(sources.values())
    assert all(0 <= r.taken <= 3 * r.size for r in mixed)


def test_near_duplicates_equal_brute_force(spark, small_dir):
    sets = {}
    for r in read(spark, small_dir, "documents"):
        words = [w.lower() for w in (r.text or "").encode().split()]
        sets[r.doc_id] = {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = queries.near_dedup_job(spark, small_dir).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(sets[i]), g, g == i) for i, g in group.items()}
