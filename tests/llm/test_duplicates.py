"""Near-duplicates, components and benchmark items against brute force."""

import random

from pyspark.sql import functions as F

from docketflow.llm.components import connected_components
from docketflow.llm.decontaminate import contained_items, without_items
from docketflow.llm.near_dedup import duplicate_groups, without_duplicates

DOCS = "doc_id long, text string, n_shingles string"  # the last name clashes with a result's


def shingle_set(text, width):
    found = [w.lower() for w in (text or "").encode().split()]
    if not found:
        return frozenset()
    return frozenset(tuple(found[i : i + width]) for i in range(max(1, len(found) - width + 1)))


def groups_by_brute_force(docs, width):
    sets, root = {}, {}
    for doc_id, text in docs:
        sets.setdefault(doc_id, []).append(shingle_set(text, width))
        root[doc_id] = doc_id
    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[:i]:
            if any(x and y and 100 * len(x & y) >= 80 * len(x | y) for x in sets[a] for y in sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {x: find(x) for x in ids}


def made_up_documents():
    """Made-up texts: copies, texts with some words changed, chains of them, short and odd ones."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefg") for _ in range(6))
    docs = []
    for group in range(12):
        base = [word() for _ in range(rng.choice((30, 120, 400)))]
        for copy in range(rng.choice((1, 2, 9))):
            text = list(base)
            for _ in range(copy * len(base) // 100):
                text[rng.randrange(len(text))] = word()
            docs.append(" ".join(text))
            if copy % 3 == 2:
                base = text  # a chain: later copies drift away
    docs += ["one two", "ONE  two\n", "one two three", "x", "x", "", " \n", None, None, "É x y z", "é x y z"]
    rng.shuffle(docs)
    return [(i * 3, text) for i, text in enumerate(docs)]


def test_groups_equal_brute_force(rows):
    docs = made_up_documents() + [(0, "one two"), (9, "x")]  # ids that several texts share
    found = duplicate_groups(rows(DOCS, *[(*d, "x") for d in docs]), width=4).collect()
    want = groups_by_brute_force(docs, 4)
    assert len(found) == len(docs)
    assert {(r.doc_id, r.component_id, r.kept) for r in found} == {(i, c, i == c) for i, c in want.items()}
    sizes = sorted((i, len(shingle_set(t, 4))) for i, t in docs)
    assert sorted((r.doc_id, r.n_shingles) for r in found) == sizes


def test_one_large_group_of_near_copies_is_compared_in_blocks(rows, monkeypatch):
    from docketflow.llm import near_dedup

    monkeypatch.setattr(near_dedup, "BLOCK_DOCS", 20)
    rng = random.Random(2)
    base = [str(rng.random()) for _ in range(100)]
    docs = []
    for i in range(90):  # made-up near copies around the threshold
        text = list(base)
        for _ in range(rng.randrange(5)):
            text[rng.randrange(100)] = str(rng.random())
        docs.append((i, " ".join(text)))
    found = duplicate_groups(rows("doc_id long, text string", *docs), width=4).collect()
    assert {r.doc_id: r.component_id for r in found} == groups_by_brute_force(docs, 4)


def test_one_document_of_each_group_stays(rows):
    text = "a b c d e f g h"
    docs = rows(
        "doc_id long, text string, kept int",
        (1, text, 1), (1, text, 1), (2, text, 2), (3, "other words", 3), (3, "and more of them", 4), (None, text, 5), (4, None, 6), (5, "", 7),
    )
    kept = without_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.kept for r in kept.collect()) == [1, 3, 4, 6, 7]


def test_rows_without_an_id_are_compared_and_searched(rows):
    text, item = "a b c d e f g h", "one two three four five six"
    docs = rows(
        "doc_id long, text string, n int",
        (None, text, 1), (None, text, 1), (None, text.upper(), 1), (None, f"x {item} y", 2), (4, f"so {item} then", 3), (None, None, 4), (None, None, 5), (None, "", 6),
    )
    assert sorted(r.n for r in without_duplicates(docs).collect()) == [1, 2, 3, 4, 5, 6]
    assert sorted(r.n for r in without_items(docs, rows("item_id long, text string", (1, item))).collect()) == [1, 1, 1, 4, 5, 6]


def test_empty_tables(rows, spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert duplicate_groups(none).count() == 0
    assert contained_items(none, items).count() == 0
    assert without_items(rows("doc_id long, text string", (1, "a b")), items).count() == 1


def test_components_of_chains_hubs_and_loops(rows):
    edges = [(i, i + 1) for i in range(100, 160)] + [(5, x) for x in range(6, 90)] + [(200, 200), (201, 202), (202, 201)]
    found = {r.id: r.component for r in connected_components(rows("a long, b long", *edges)).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 5 for i in range(5, 90)}, 201: 201, 202: 201}


def test_contained_items_equal_brute_force(rows):
    rng = random.Random(8)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    items = [(i, words(n)) for i, n in enumerate((6, 12, 40, 300, 5))]
    docs = []
    for i in range(60):  # made-up documents with whole, changed and cut items inside
        text = words(rng.choice((3, 50, 2000)))
        item = list(items[i % 5][1])
        for _ in range(i % 7):
            item[rng.randrange(len(item))] = "changed"
        docs.append((i, " ".join([*text, *item[: len(item) - i % 4], *words(5)])))
    items = [(i, " ".join(x)) for i, x in items] + [(7, "two words"), (6, "words"), (8, None), (9, ""), (None, "a b c d e f")]
    docs += [(100, "Two  WORDS"), (101, "so two words more"), (104, "two swords"), (102, None), (103, ""), (None, items[0][1])]
    found = contained_items(rows("doc_id long, text string", *docs), rows("item_id long, text string", *items))
    want = set()
    for d, text in docs:
        for i, item in items:
            a, b = shingle_set(text, min(5, len((item or "").split()) or 5)), shingle_set(item, 5)
            if None not in (d, i) and b and 100 * len(a & b) >= 80 * len(b):
                want.add((d, i, len(b), len(a & b)))
    assert {(r.doc_id, r.item_id, r.n_shingles, r.n_found) for r in found.collect()} == want and len(want) > 20


def test_search_for_items_runs_no_python(rows):
    plan = contained_items(rows("doc_id long, text string", (1, "a")).where(F.col("doc_id") > 0), rows("item_id long, text string", (1, "a")))
    assert "Python" not in plan._jdf.queryExecution().toString()
