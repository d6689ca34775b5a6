"""Suffix sorting and the removal of repeated strings against brute-force versions, on made-up texts."""

import random

import numpy as np
import pytest

from docketflow.llm import queries, repeated_strings
from docketflow.llm.suffix_order import sorted_suffixes


def test_suffixes_equal_a_plain_sort():
    rng = random.Random(8)
    for _ in range(600):
        kinds = rng.choice((1, 2, 3, 9, 400))
        items = [rng.randrange(kinds) for _ in range(rng.randrange(0, 60))] * rng.choice((1, 1, 3))
        limit = rng.choice((1, 3, 50))
        memory = rng.choice(((1 << 24, 1 << 28), (4, 100), (0, 0)))  # small ones recurse and use the disk
        places, common = sorted_suffixes(np.array(items, np.int64), limit, *memory)
        order = sorted(range(len(items)), key=lambda i: items[i:])
        assert places.tolist() == order
        for k, (a, b) in enumerate(zip(order, order[1:])):
            same = 0
            while same < limit and max(a, b) + same < len(items) and items[a + same] == items[b + same]:
                same += 1
            assert common[k + 1] == same


def plain_removal(docs, length):
    """For each document, which of its bytes go."""
    owner = {}
    data = [((2**63 - 1 if doc is None else doc), (text or "").encode()) for doc, text in docs]
    for doc, text in data:
        for i in range(len(text) - length + 1):
            key = text[i : i + length]
            owner[key] = min(owner.get(key, doc), doc)
    out = []
    for doc, text in data:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if owner[text[i : i + length]] < doc:
                gone[i : i + length] = b"\x01" * length
        out.append(gone)
    return data, out


@pytest.mark.parametrize("group_bytes", [4_000_000, 3000])
def test_removal_equals_a_plain_search(rows, monkeypatch, group_bytes):
    for name in ("GROUP_BYTES", "HASH_GROUP_BYTES", "SORTED_TOGETHER"):
        monkeypatch.setattr(repeated_strings, name, group_bytes)
    monkeypatch.setattr(repeated_strings, "SENT_TOGETHER", 200)
    rng = random.Random(group_bytes)
    passages = ["".join(rng.choice("abcdé .") for _ in range(rng.randrange(30, 160))) for _ in range(8)] + ["-" * 300, "ab" * 90]
    docs = [(None, None), (3, ""), (7, "x" * 49), (8, "x" * 50), (9, "x" * 51), (9, "x" * 51)]
    for doc in range(20, 140):
        parts = [rng.choice(passages) if rng.random() < 0.5 else "".join(rng.choice("abcdé .") for _ in range(rng.randrange(80))) for _ in range(rng.randrange(5))]
        parts = [x[rng.randrange(20) :] if rng.random() < 0.5 else x for x in parts]
        docs.append((rng.choice((doc, doc, doc, doc - 1, None)), "".join(parts)))
    rng.shuffle(docs)
    table = rows("doc_id long, text string, row string", *[(*x, "clash") for x in docs])
    want = []
    for (doc, text), (_, data), gone in zip(docs, *plain_removal(docs, 50)):
        kept = bytes(x for x, g in zip(data, gone) if not g)
        edges = [i for i in range(len(gone) + 1) if (i and gone[i - 1]) != (i < len(gone) and gone[i])]
        want.append((doc, list(zip(edges[::2], edges[1::2])), kept))
    found = [(r.doc_id, [tuple(x) for x in r.removed], bytes(r.kept)) for r in repeated_strings.without_repeats(table).collect()]
    key = lambda r: (r[0] is None, r[0] or 0, r[2], r[1])
    assert sorted(found, key=key) == sorted(want, key=key)


def test_an_empty_table_gives_an_empty_result(rows):
    assert repeated_strings.without_repeats(rows("doc_id long, text string", (1, "a")).limit(0)).collect() == []


def test_report_of_a_whole_table(spark, small_dir):
    found = queries.repeated_strings_job(spark, small_dir).toPandas()
    docs = queries.table(spark, small_dir, "documents").select("doc_id", "text").toPandas().sort_values("doc_id")
    _, gone = plain_removal(list(docs.itertuples(index=False, name=None)), 50)
    found = found.sort_values("doc_id")
    assert found.n_removed.tolist() == [sum(x) for x in gone]
    assert found.n_bytes.tolist() == [len(x) for x in gone]
