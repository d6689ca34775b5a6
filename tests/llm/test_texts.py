"""Quality rules, toxicity, HTML extraction and URL filters on small made-up inputs."""

import random
import re
import time

import numpy as np
from pyspark.sql import functions as F

from docketflow.llm import html_text, quality, toxicity, url_filter

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_statistics_equal_a_plain_count():
    rng = random.Random(1)
    texts = [None, "", " \n\t", "a", "a a a a a a", "é # | x\n\né # | x\nb", "a\x1cb\x85c d", "a b c d e\n" * 3, "x" * 100_000]
    texts += ["".join(rng.choice("ab \n#") for _ in range(rng.randrange(200))) for _ in range(200)]
    for text in texts:
        words = WORD.findall(text or "")
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        want = [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)]
        assert quality.statistics(text)[0] == want, text


def test_forest_rejects_junk_and_keeps_clean_texts(rows):
    rng = random.Random(3)
    clean = lambda: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 9))) for _ in range(rng.randrange(12, 90)))
    texts = [(i, clean() if i % 8 else clean().replace(" ", " | "), int(i % 8 > 0)) for i in range(900)]  # made-up junk: every eighth
    docs = rows("doc_id long, text string, quality int, kept string", *[(*t, "clash") for t in texts], (9001, None, 1, ""), (9002, "", 0, ""))
    forest = quality.fit_forest(docs.drop("quality"), docs.where("doc_id < 450").select("doc_id", "quality"))
    found = docs.select("doc_id", "quality", quality.assess(F.col("text"), forest)["kept"].alias("k")).where("doc_id BETWEEN 450 AND 9000").collect()
    assert np.mean([r.k for r in found if r.quality]) > 0.99
    assert np.mean([r.k for r in found if not r.quality]) < 0.05


def test_forest_without_labels_applies_only_the_hard_rules(rows, spark):
    docs = rows("doc_id long, text string", (1, "a b c d e f g h i j"), (2, "a b"), (3, None))
    forest = quality.fit_forest(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r.k for r in docs.orderBy("doc_id").select(quality.assess(F.col("text"), forest)["kept"].alias("k")).collect()] == [True, False, False]


def test_toxicity_finds_held_out_documents(rows):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(5))
    docs = []
    for i in range(1200):  # made-up texts; made-up stand-ins for insults: "zqv..." and "grumpel"
        text = [word() for _ in range(60)]
        toxic = int(i % 6 == 0)
        if toxic:
            text[rng.randrange(60)] = rng.choice(("zqv" + word(), "Grumpel!"))
        docs.append((i, " ".join(text), toxic))
    docs = rows("doc_id long, text string, toxic int", *docs, (5000, None, None), (5001, "", 0))
    model = toxicity.fit_toxicity(docs.select("doc_id", "text"), docs.where("doc_id % 3 > 0 OR doc_id % 18 = 0").where("doc_id % 5 > 0"))
    found = docs.select("toxic", toxicity.toxicity_score(F.col("text"), model).alias("s")).where("toxic IS NOT NULL").collect()
    assert np.mean([r.s >= 0.7 for r in found if r.toxic]) > 0.95
    assert np.mean([r.s >= 0.7 for r in found if not r.toxic]) < 0.01


def test_naming_a_group_does_not_change_the_score():
    """In these made-up labels, insults often stand beside one group's name."""
    names = ["women$", "women", "wom", "insult$"]
    held = [[0, 1, 2, 3]] * 40 + [[3]] * 10 + [[0, 1, 2]] * 5 + [[]] * 100
    toxic = np.array([1.0] * 50 + [0.0] * 105)
    from collections import Counter

    plain = toxicity.fit_weights(held, toxic, names, Counter(women=45), pairing=0)
    fair = toxicity.fit_weights(held, toxic, names, Counter(women=45))
    effect = lambda m: abs(sum(m.weights.get(f, 0) for f in toxicity.features("women")))
    assert effect(fair) < 0.2 < effect(plain)
    assert fair.weights["insult$"] > 3


def test_toxicity_without_both_labels_scores_zero(rows):
    docs = rows("doc_id long, text string, toxic int", (1, "a", 0), (2, "b", 0))
    model = toxicity.fit_toxicity(docs, docs)
    assert all(r.s < 1e-6 for r in docs.select(toxicity.toxicity_score(F.col("text"), model).alias("s")).collect())


PAGE = """<html><body class="has-sidebar"><header><h1>Site</h1></header><div id="menu">Home</div>
<div class="cookie-notice">We use cookies, really, a lot of them, always.</div>
<div class="wrap"><h2>The title</h2><div class="content"><div><p>First, a sentence &amp; more,  with commas.</p>
<p>Second<br>line <b>bo</b>ld.</p></div><section><p>Third part, short.</p><ul><li>one<li>two</ul></section><form>Name <input></form></div>
<div id="comments"><p>A reader says, this is a long, long, long comment, with many, many commas, and goes on, and on, and on.</p></div></div>
<aside>Other</aside><footer>End</footer><script>var x = "<p>no</p>";</script></body></html>"""  # a made-up page


def test_main_text_leaves_page_furniture_out(rows):
    want = ["The title", "First, a sentence & more, with commas.", "Second line bold.", "Third part, short.", "one", "two"]
    assert html_text.main_text(PAGE).split("\n\n") == want
    assert html_text.main_text("<nav>x</nav><article><header><h1>T</h1></header><p>a<p>b</article><p>c") == "T\n\na\n\nb"
    pages = rows("html string", (None,), ("",), ("<nav>a</nav>",), ("<" * 1000,), ("<div>" * 5000 + "deep",), ("plain",))
    found = [r.t for r in pages.select(html_text.extract_text(F.col("html")).alias("t")).collect()]
    assert found[:3] == ["", "", ""] and found[4:] == ["deep", "plain"]


def test_main_text_survives_layout_around_the_page():
    """Made-up pages whose text lies inside one form, or inside an element named after a part of the layout."""
    text = "<h2>Title</h2><p>One sentence, with a comma.</p><p>Another one, a bit longer than the first.</p>"
    side = '<div class="sidebar"><p>About us.</p></div><div id="comments"><p>Nice, really.</p></div>'
    want = "Title\n\nOne sentence, with a comma.\n\nAnother one, a bit longer than the first."
    for name in ("<form id=aspnetForm>", '<div class="page has-sidebar">', '<div class="page comments-open">', "<form><div class=no-sidebar>"):
        for inner in (f"<div>{text}</div>", f"<article>{text}</article>"):
            assert html_text.main_text(f"<body>{name}{inner}{side}") == want, (name, inner)


def test_main_text_keeps_short_sections():
    """A made-up article without marks: nested sections, of which one is long, and short paragraphs further out."""
    long, short = ["A part, and more. " * 17] * 6, "Some words. " * 12
    section = lambda *texts: "<div><div>" + "".join(f"<p>{x}</p>" for x in texts) + "</div></div>"
    links = "<div><div><a href=a>One page</a> <a href=b>Another page</a></div></div>"
    page = f"<div>{links}<p>Opening.</p><div>{section(short)}{section(*long)}{section(short)}</div><div>The <b>end</b>.{links}</div></div>"
    want = ["Opening.", short.strip(), *[x.strip() for x in long], short.strip(), "The end."]
    assert html_text.main_text(page).split("\n\n") == want


def test_url_rules_and_parts(rows):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow"}
    urls = ["https://A.Example.com/en/x?y", "http://www.example.com/en/", "http://notexample.com/en/", "http://example.com", None, "no scheme", "x://h.org#f", "x://h.org?/p"]
    found = url_filter.judge_urls(rows("page_id int, url string, host int, blocked int", *[(i, u, 0, 0) for i, u in enumerate(urls)]), rules)
    got = [(r.host, r.path, r.rule) for r in found.orderBy("page_id").collect()]
    assert got == [
        ("a.example.com", "/en/x", "example.com/en/"), ("www.example.com", "/en/", "www.example.com/en/"), ("notexample.com", "/en/", "com/"),
        ("example.com", "", None), ("", "", None), ("", "", None), ("h.org", "", None), ("h.org", "", None),
    ]
    assert {r.verdict for r in found.collect()} <= {"allow", "block"}


def test_url_model_generalises(rows):
    rng = random.Random(6)
    def url(bad):  # made-up spam: digits and many parameters
        name = "".join(rng.choice("abcdefgh") for _ in range(8))
        tail = "&".join(f"{c}={rng.randrange(10**6)}" for c in "abcde") if bad else "about"
        return f"http://{name}.org/{rng.randrange(100)}/{'?' if bad else ''}{tail}"
    data = [(url(i % 3 == 0), i % 3 == 0) for i in range(400)]
    model = url_filter.fit_url_model(rows("url string, blocked boolean", *data[:250], (None, True)), rounds=5)
    new = rows("url string, _b boolean", *data[250:]).withColumns({"host": url_filter.url_host("url"), "path": url_filter.url_path("url")})
    assert np.mean([r._b == r.blocked for r in model.blocks(new).collect()]) > 0.95


def test_url_model_learns_from_different_urls(rows):
    data = [(f"http://host{i}.org/", i % 2 == 0) for i in range(6) for _ in range(20)]
    model = url_filter.fit_url_model(rows("url string, blocked boolean", *data), max_labelled=6, rounds=1)
    assert model.trees is not None and model.prior == 0.5


def test_url_trees_learn_more_than_their_own_hosts(rows):
    rng = random.Random(9)
    def url(i, bad):  # made-up spam: its parameters give it away in 90% of cases
        marked = bad if rng.random() < 0.9 else not bad
        return f"http://host{i}.org/a{'?a=1&b=2&c=3' if marked else ''}"
    data = [(url(i, i % 3 == 0), i % 3 == 0) for i in range(2000)]
    model = url_filter.fit_url_model(rows("url string, blocked boolean", *data[:1500]), rounds=5)
    new = rows("url string, _label boolean", *data[1500:]).withColumns({"host": url_filter.url_host("url"), "path": url_filter.url_path("url")})
    assert np.mean([r.blocked == r._label for r in model.blocks(new).collect()]) > 0.85


def test_sections_stay_whatever_they_are_about():
    text = "The first words of a long enough paragraph, with commas, and more."
    parts = ["<section id='related-work'>", "<section id=search-algorithm>", "<div class='social-history'>", "<div class='page has-sidebar'>"]
    kept = [f"{text} {i}" for i in range(len(parts))]
    gone = "".join(f"<div class='{x}'><p>{text} gone</p></div>" for x in ("comment-list", "cookie-notice", "related-articles", "newsletterSignup", "ad"))
    page = "<article><h1>Title</h1>" + "".join(f"{a}<p>{b}</p></{a[1:].split()[0]}>" for a, b in zip(parts, kept)) + gone + "</article>"
    assert html_text.main_text(page) == "\n\n".join(["Title", *kept])


def test_broken_pages_take_linear_time():
    start = time.process_time()
    text = html_text.main_text("<div>" * 50_000 + "<p>words, and more words" + "</section>" * 100_000 + " end")
    assert text == "words, and more words end"
    assert time.process_time() - start < 20
