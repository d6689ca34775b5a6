"""Periodic runs and conversation repair against brute-force versions, on made-up texts and chat turns."""

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from docketflow.llm import queries
from docketflow.llm.common_prefixes import COVER, MODULUS, CommonPrefixes
from docketflow.llm.conversation_repair import cheapest_repair, repaired_roles
from docketflow.llm.periodic_runs import find_runs, periodic_runs

COMPLETE = re.compile(r"(s?(ua)+)?\Z")


def plain_runs(items):
    """Extends every repetition for every period, and keeps the smallest period of each stretch."""
    found = {}
    for period in range(1, len(items) // 4 + 1):
        i = 0
        while i + period < len(items):
            j = i
            while j + period < len(items) and items[j] == items[j + period]:
                j += 1
            if j > i and j - i + period >= max(6, 4 * period):
                found.setdefault((i, j - i + period), period)
            i = j + 1
    return sorted(((*k, p) for k, p in found.items()), key=lambda r: (r[0], r[2]))


def odd_sequence(rng):
    n = rng.randrange(0, 130)
    items = [rng.randrange(rng.choice((1, 2, 3, 9))) for _ in range(n)]
    if n and rng.random() < 0.6:
        a = rng.randrange(n)
        p = rng.randrange(1, n - a + 1)
        items = [items[i] if i < a else items[a + (i - a) % p] for i in range(n)]
    return items


def test_cover_holds_every_distance():
    assert {(a - b) % MODULUS for a in COVER for b in COVER} == set(range(MODULUS))


def test_common_prefixes_equal_a_plain_comparison():
    rng = random.Random(5)
    for _ in range(150):
        items = odd_sequence(rng) + odd_sequence(rng)
        pairs = [sorted(rng.sample(range(len(items) + 1), 2)) for _ in range(50)] if len(items) > 1 else []
        if not pairs:
            continue
        a, b = np.array(pairs).T
        want = [next((k for k in range(len(items) - y) if items[x + k] != items[y + k]), len(items) - y) for x, y in pairs]
        assert CommonPrefixes(np.array(items))(a, b).tolist() == want


def test_runs_equal_a_plain_search():
    rng = random.Random(6)
    for _ in range(500):
        texts = [odd_sequence(rng) for _ in range(rng.randrange(0, 5))]
        found = find_runs([np.array(x, np.int64) for x in texts])
        assert [[tuple(r) for r in x.tolist()] for x in found] == [plain_runs(x) for x in texts]


def test_runs_of_texts_that_share_words():
    """The word 0 stands at four multiples of 100 of the joined texts, each in another text."""
    fresh = iter(range(1, 10_000))
    texts = [[next(fresh) for _ in range(n)] + [0] for n in (100, 98, 98, 98)]
    texts[-1] += [next(fresh) for _ in range(400)]
    assert [x.tolist() for x in find_runs([np.array(x, np.int64) for x in texts])] == [[]] * 4
    rng = random.Random(8)
    for _ in range(200):
        texts = [[0 if rng.random() < 0.5 else rng.randrange(1000) for _ in range(rng.randrange(150))] for _ in range(8)]
        found = find_runs([np.array(x, np.int64) for x in texts])
        assert [[tuple(r) for r in x.tolist()] for x in found] == [plain_runs(x) for x in texts]


def test_runs_of_odd_rows(rows):
    docs = rows("doc_id long, text string, runs string", (1, None, ""), (2, "", ""), (3, " \n", ""), (4, "x a b\n" + "a b " * 5 + "é", "clash"),
                (4, "x a b\n" + "a b " * 5 + "é", "clash"), (None, "a a a a a", ""), (6, "a " * 30_000, ""))
    found = docs.select("doc_id", periodic_runs(F.col("text")).alias("r")).select("doc_id", "r.*").collect()
    assert [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in found] == [
        (1, [], ""), (2, [], ""), (3, [], ""), (4, [(1, 12, 2)], "x a b é"), (4, [(1, 12, 2)], "x a b é"), (None, [], "a a a a a"), (6, [(0, 30_000, 1)], "a"),
    ]
    report = {r.doc_id: r for r in queries.run_reports(docs).collect()}
    assert tuple(report[4])[1:6] == (1, 1, 12, 2, 6000) and tuple(report[1])[1:6] == (0, None, None, None, None)
    assert report[4].runs_sha256 == hashlib.sha256(b"1,12,2\n").hexdigest()
    assert report[4].collapsed_sha256 == hashlib.sha256("x a b é".encode()).hexdigest()
    assert queries.run_reports(docs.limit(0)).collect() == []


def plain_repair(initials, faults):
    """Tries all edits that could still beat the best ones found."""
    best = 3 * len(initials), "D" * len(initials)

    def extend(place, roles, cost, edits, inserted):
        nonlocal best
        if cost > best[0]:
            return
        if place == len(initials) and COMPLETE.match(roles):
            best = min(best, (cost, edits))
        if inserted < 3:
            for role in "ua":
                extend(place, roles + role, cost + 2, edits + "I", inserted + 1)
        if place < len(initials):
            extend(place + 1, roles, cost + 3, edits + "D", inserted)
            if faults[place] in "-t":
                extra = faults[place] == "t"
                extend(place + 1, roles + initials[place], cost + extra, edits + "K", inserted)
                for role in "ua":
                    extend(place + 1, roles + role, cost + 2 + extra, edits + "R", inserted)

    extend(0, "", 0, "", 0)
    return best


def test_repairs_are_the_cheapest_and_first():
    rng = random.Random(7)
    for _ in range(250):
        n = rng.randrange(0, 6)
        initials, faults = ("".join(rng.choice(x) for _ in range(n)) for x in ("suuaa?", "---tbd"))
        cost, edits = cheapest_repair(initials, faults)
        assert (cost, edits) == plain_repair(initials, faults), (initials, faults)
        assert COMPLETE.match("".join(role[0] if role else initials[place - 1] for place, role in repaired_roles(initials, edits)))


def test_long_conversations_are_repaired_whole():
    cost, edits = cheapest_repair("ua" * 5000 + "u", "-" * 10_001)
    assert (cost, edits) == (2, "K" * 10_001 + "I")


def test_repair_of_odd_conversations(rows, spark):
    turns = rows(  # made-up chat turns
        "conv_id long, turn long, role string, text string, place string",
        (1, 0, "user", "Hi.", ""), (1, 1, "assistant", "Yes?", ""), (1, 4, "user", "Hi.", ""), (1, 5, "assistant", "cut of", ""),
        (2, None, None, None, ""), (2, None, "user", "\t", ""), (None, 3, "user", "A!", ""), (None, 3, "user", "A!", ""), (3, 7, "", "No.", ""),
    )
    ids = turns.select("conv_id").union(rows("conv_id long", (9,)))
    found = {r.conv_id: tuple(r)[1:] for r in queries.conversation_repairs(turns, ids).collect()}
    sha = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert found == {
        # The repeated "Hi." goes; to delete its answer costs as much as a new user turn before it, and comes first.
        1: (2, 0, 1, 1, 0, 6, "KKDD", sha("user:Hi.", "assistant:Yes?")),
        2: (0, 2, 0, 0, 1, 6, "DD", sha()),
        None: (0, 0, 1, 0, 1, 5, "KDI", sha("user:A!", "assistant:")),
        3: (0, 0, 0, 0, 0, 3, "D", sha()),
        9: (0, 0, 0, 0, 0, 0, "", sha()),
    }
    assert queries.conversation_repairs(turns.limit(0), ids.limit(0)).collect() == []
