"""Archives, token files, token counts and mixing: exact round trips and brute force."""

import base64
import hashlib
import json
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from docketflow.llm import mixing, queries, token_counts, token_files, warc

PAGES = [
    (4, "http://a/", "<p>same</p>"), (2, "http://b/\r\nX: y", "<p>same</p>"), (9, None, "<p>same</p>"), (5, "u", None), (6, "u", ""), (7, "u", "é\r\n\r\nWARC/1.1"),
    (None, "u", "<p>same</p>"), (8, "u", "z" * 3_000_000), (2, "http://b/", "<p>same</p>"),
]  # made-up pages


def test_archives_round_trip(rows):
    pages = rows("page_id long, url string, html string, digest int", *[(*p, 1) for p in PAGES])
    index = warc.write_archives(pages)
    found = warc.read_archives(index).collect()
    assert len(found) == len(PAGES) == index.count()
    text = {p[0]: (p[2] or "").encode() for p in PAGES}
    smallest = {}
    for page_id, data in text.items():
        if page_id is not None:
            smallest[data] = min(page_id, smallest.get(data, page_id))
    for r in found:
        data = text[r.page_id]
        first = smallest[data]
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if r.page_id == first else ("revisit", first))
        assert r.payload == (bytes(data) if r.record_type == "response" else None)
    one = warc.read_pages(index.where("page_id = 7")).first()
    assert warc.parse_record(bytes(one.record))[2] == text[7]


def test_small_payloads_can_be_stored_again(rows):
    index = warc.write_archives(rows("page_id long, url string, html string", *PAGES), min_revisit_bytes=1)
    assert {r.page_id for r in warc.read_archives(index).where("payload_bytes = 0 AND record_type = 'response'").collect()} == {5, 6}


def test_empty_tables_give_empty_outputs(spark):
    assert warc.read_archives(warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"))).count() == 0
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert queries.token_file_contents(docs).count() == 0
    assert mixing.mix_sources(docs).count() == 0


def test_token_files_hold_what_the_tokenizer_gives(rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(queries.tokenizer_file())
    texts = ["b c", None, "", " a  b\n\n c", "x² don't 汉字 a\u0301 \x1c y", "\t", "word " * 5000, "foo <|endoftext|> bar"]
    docs = [(i * 7 % 11, t) for i, t in enumerate(texts)]
    manifest = token_files.write_token_files(rows("doc_id long, text string, shard int", *[(*d, 0) for d in docs]), queries.tokenizer_file(), 2)
    found = token_files.map_documents(manifest, lambda i, start, ids: (i, start, ids.tolist()), "doc_id long, start long, ids array<int>")
    start = 0
    for r, (doc_id, text) in zip(found.orderBy("start").collect(), sorted(docs), strict=True):
        assert (r.doc_id, r.start, r.ids) == (doc_id, start, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        start += len(r.ids)


def test_remembered_words_give_the_same_ids(monkeypatch):
    """Random texts from odd parts, made up for the test, with a memory that is emptied often."""
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "REMEMBERED", 50)
    encode, plain = token_files.ByteLevelEncoder(queries.tokenizer_file()), Tokenizer.from_str(queries.tokenizer_file())
    parts = [*" \n\t\x85\xa0aéßªµ²½1٣字\u0301'!_\x00", "  ", " ", " ", "'s", "'ll", "don't", "LL", "<|endoftext|>", "...", "Word"]
    pick = random.Random(5)
    for _ in range(3000):
        text = "".join(pick.choices(parts, k=pick.randrange(12)))
        assert np.frombuffer(encode(text), encode.dtype).tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def greedy(word, entries, inner):
    count = 0
    while word:
        size = next((n for n in range(len(word), 0, -1) if word[:n] in (inner if count else entries)), 0)
        if not size:
            return -1
        word, count = word[size:], count + 1
    return count


@pytest.mark.parametrize("split", [False, True])
def test_piece_counts_equal_greedy_search(split):
    rng = np.random.default_rng(3)
    make = lambda n, most: {bytes(rng.choice([97, 98, 99], rng.integers(1, most))) for _ in range(n)}
    for _ in range(60):
        first, rest = make(12, 6), make(12, 6)
        counter = token_counts.PieceCounter(first, rest if split else None)
        for word in make(60, 15):
            assert counter.count(word) == greedy(word, first, rest if split else first), (first, rest, word)


def test_token_counts_of_texts(rows):
    entries = token_counts.byte_level_entries(json.loads(queries.tokenizer_file())["model"]["vocab"])
    docs = rows("text string", ("the  the\n",), (None,), ("",), ("é\U0001f600",))
    found = [tuple(r.c) for r in docs.select(token_counts.token_counts(F.col("text"), entries).alias("c")).collect()]
    assert found[:3] == [(2, 2, 0, 1), (0, 0, 0, 0), (0, 0, 0, 0)] and found[3][0] == 1 and found[3][2] == 0


def targets_by_loop(sizes, weights, epochs):
    left, total, out = sorted(sizes, key=lambda s: (s is None, s)), sum(sizes.values()), {}
    weight = {s: weights[i % len(weights)] for i, s in enumerate(left)}
    while left:
        share = {s: total * weight[s] / sum(weight[x] for x in left) for s in left}
        full = [s for s in left if share[s] > epochs * sizes[s]]
        for s in full or left:
            out[s] = epochs * sizes[s] if full else share[s]
            total -= out[s]
        left = [s for s in left if s not in out]
    return out


def test_mix_meets_targets(rows):
    rng = np.random.default_rng(1)
    sources = ["a", "b", "c", "", None, "Z", "tiny"]
    docs = [(i, "w " * int(rng.integers(1, 60)), sources[min(int(rng.exponential(1.2)), 5)]) for i in range(3000)]
    docs += [(9000, "x y z", "tiny"), (9001, None, "a"), (9002, "", "none"), (9000, "x y z", "tiny")]
    table = rows("doc_id long, text string, source string, size string, n_chars long", *[(*d, "clash", 1) for d in docs])
    found = mixing.mix_sources(table).collect()
    sizes, taken, source = {}, {}, {d[0]: d[2] for d in docs}
    for r in found:
        sizes[source[r.doc_id]] = sizes.get(source[r.doc_id], 0) + r.size
        taken[source[r.doc_id]] = taken.get(source[r.doc_id], 0) + r.taken
        assert r.taken <= 3 * r.size
    want = targets_by_loop(sizes, (1, 2, 3), 3)
    for r in found:
        s = source[r.doc_id]
        assert r.source_size == sizes[s] and abs(r.target - want[s]) < 1e-6
    assert all(abs(taken[s] - want[s]) <= 5 for s in sizes)
    assert sorted(found, key=str) == sorted(mixing.mix_sources(table.repartition(7)).collect(), key=str)
    mixed = mixing.mixed_documents(table)
    assert mixed.columns == table.columns
    given, words = {(d[0], d[1], d[2]) for d in docs}, dict.fromkeys(sizes, 0)
    for r in mixed.collect():
        assert (r.doc_id, r.text, r.source) in given  # whole texts only
        words[r.source] += len(r.text.split())
    assert all(abs(words[s] - want[s]) <= 30 for s in sizes)  # half of the longest text
    copies = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    rows_of = {i: [r for r in found if r.doc_id == i and r.size] for i in source}
    for i, same in rows_of.items():  # the plan's words, rounded to whole texts
        assert sum(r.taken // r.size for r in same) <= copies.get(i, 0) <= sum(-(-r.taken // r.size) for r in same)


def test_mix_keeps_long_texts_whole(rows):
    docs = rows("doc_id long, text string, source string", (1, "a " * 1000, "a"), (2, "b " * 900, "a"), *[(i, "c " * 100, "b") for i in range(3, 9)])
    texts = {r.text for r in docs.collect()}
    assert {r.text for r in mixing.mixed_documents(docs).collect()} <= texts


def test_pipeline_runs_on_the_small_tables(spark, small_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    assert corpus_pipeline.run(spark, small_dir).count() > 50
