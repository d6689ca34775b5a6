"""URL filters: rules for hosts and paths, and boosted trees for the URLs that no rule covers.

The trees look only at the URL: its length, depth, share of digits, entropy and number of
parameters, and at what the labelled URLs say about the end of its host name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketflow.sources.storage import written

# Labelled URLs that the trees are fitted on, at most.
MAX_LABELLED = 50_000
# Parts of the labelled URLs; each learns with the label statistics of the others.
FOLDS = 5
FEATURES = ["length", "host_length", "depth", "digits", "entropy", "parameters", "host_parts", "top_rate", "host_rate", "host_seen"]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: str) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: str) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest rule that fits, or NULL.

    A rule is a host and the start of a path, like ``example.com/en/``. It fits the host and all its subdomains.
    """
    def fits(rule: str) -> Column:
        name, slash, rest = rule.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)

    return F.coalesce(*[F.when(fits(r), F.lit(r)) for r in sorted(rules, key=lambda r: (-len(r), r))], F.lit(None).cast("string"))


def _lexical(urls: DataFrame) -> DataFrame:
    """Adds the features of (host, path, url) that need no labels, and the host's ends that the statistics are for."""
    url = F.coalesce("url", F.lit(""))
    length = F.length(url)
    times = F.transform(F.array_distinct(F.split(url, "")), lambda c: (length - F.length(F.replace(url, c, F.lit("")))).cast("double"))
    bits = F.aggregate(F.filter(times, lambda n: n > 0), F.lit(0.0), lambda total, n: total + n * F.log2(n))
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    return urls.withColumns({
        "length": length.cast("double"),
        "host_length": F.length("host").cast("double"),
        "depth": F.size(F.filter(F.split("path", "/"), lambda x: x != "")).cast("double"),
        "digits": F.length(F.regexp_replace(url, "[^0-9]+", "")) / F.greatest(length, F.lit(1)),
        "entropy": F.when(length > 0, F.log2(length) - bits / length).otherwise(0.0),
        "parameters": F.when(query == "", 0.0).otherwise(F.size(F.split(query, "[&;]")).cast("double")),
        "host_parts": F.size(F.split("host", r"\.")).cast("double"),
        "top": F.substring_index("host", ".", -1),
        "name": F.substring_index("host", ".", -3),
    })


class UrlModel:
    """Boosted trees with the label statistics of host endings; without labels of both kinds, one fixed verdict."""

    def __init__(self, trees: GBTClassificationModel | None, rates: dict[str, DataFrame], prior: float):
        self.trees, self.rates, self.prior = trees, rates, prior

    def _features(self, urls: DataFrame, rates: dict[str, DataFrame], *more: str) -> DataFrame:
        rows = _lexical(urls)
        for key, table in rates.items():
            rows = rows.join(F.broadcast(table), [key, *more], "left")  # no more rows than labelled URLs
        rows = rows.withColumns({
            "top_rate": F.coalesce("top_rate", F.lit(self.prior)), "host_rate": F.coalesce("host_rate", "top_rate", F.lit(self.prior)),
            "host_seen": F.log1p(F.coalesce("host_seen", F.lit(0))),
        })
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)

    def blocks(self, urls: DataFrame) -> DataFrame:
        """Adds a boolean ``blocked`` to rows that have url, host and path, and otherwise only columns that start with ``_``."""
        if self.trees is None:
            return urls.withColumn("blocked", F.lit(self.prior > 0.5))
        kept = urls.columns
        return self.trees.transform(self._features(urls, self.rates)).select(*kept, (F.col("prediction") > 0.5).alias("blocked"))


def fit_url_model(labelled: DataFrame, max_labelled: int = MAX_LABELLED, rounds: int = 20) -> UrlModel:
    """Fits the trees on at most ``max_labelled`` different URLs of (url, blocked); rows with a NULL are ignored.

    A URL with both labels gets the more frequent one, and counts as blocked if they are equally frequent.
    """
    rows = labelled.where("url IS NOT NULL AND blocked IS NOT NULL").select("url", F.col("blocked").cast("double").alias("label"))
    rows = rows.groupBy("url").agg((F.avg("label") >= 0.5).cast("double").alias("label"))
    rows = rows.orderBy(F.xxhash64("url"), "url").limit(max_labelled)
    rows = written(rows.withColumns({"host": url_host("url"), "path": url_path("url")}), "labelled-urls")
    kinds = {x.label: x["count"] for x in rows.groupBy("label").count().collect()}
    prior = kinds.get(1.0, 0) / max(sum(kinds.values()), 1)
    if len(kinds) < 2:
        return UrlModel(None, {}, prior)
    # The trees learn from rates that other URLs give: with its own label in them, a host of one URL would tell them the answer.
    rows = rows.withColumn("fold", F.pmod(F.xxhash64("url"), F.lit(FOLDS)))
    smooth = lambda total, count: (total + 5 * prior) / (count + 5)
    rates, others = {}, {}
    for key, rate, seen in (("top", "top_rate", []), ("name", "host_rate", ["host_seen"])):
        parts = written(_lexical(rows).groupBy(key, "fold").agg(F.sum("label").alias("total"), F.count("*").alias("count")), "url-rates")
        whole = parts.groupBy(key).agg(F.sum("total").alias("all"), F.sum("count").alias("n"))
        counted = [F.col("n").alias(x) for x in seen]
        rates[key] = written(whole.select(key, smooth(F.col("all"), F.col("n")).alias(rate), *counted), "url-rates")
        left = parts.join(whole, key).select(key, "fold", (F.col("all") - F.col("total")).alias("all"), (F.col("n") - F.col("count")).alias("n"))
        others[key] = written(left.where("n > 0").select(key, "fold", smooth(F.col("all"), F.col("n")).alias(rate), *counted), "url-rates")
    model = UrlModel(None, rates, prior)
    table = written(model._features(rows, others, "fold").select("features", "label"), "url-features")
    model.trees = GBTClassifier(maxIter=rounds, maxDepth=4, stepSize=0.2, seed=3).fit(table)
    return model


def judge_urls(pages: DataFrame, rules: dict[str, str], labelled: DataFrame | None = None) -> DataFrame:
    """The verdict on each page's URL: (page_id, host, path, rule, verdict), a row for each input row.

    ``rules`` maps rules to ``allow`` or ``block``; the longest that fits decides. The model
    judges the other URLs. It learns from ``labelled`` (url, blocked) or, without it, from the URLs
    that rules decide. A NULL URL, or one without ``://``, has an empty host and path and fits no rule.
    Other columns are ignored.
    """
    rows = pages.select(F.col("page_id").alias("_page_id"), "url").withColumns({"host": url_host("url"), "path": url_path("url")})
    rows = rows.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), list(rules)))
    by_rule = reduce(lambda found, r: found.when(F.col("_rule") == r, F.lit(rules[r])), rules, F.when(F.lit(False), F.lit("")))
    rows = rows.withColumn("_verdict", by_rule)
    if labelled is None:
        labelled = rows.where("_rule IS NOT NULL").select("url", (F.col("_verdict") == "block").alias("blocked"))
    judged = fit_url_model(labelled).blocks(rows)
    verdict = F.coalesce("_verdict", F.when(F.col("blocked"), "block").otherwise("allow"))
    return judged.select(F.col("_page_id").alias("page_id"), "host", "path", F.col("_rule").alias("rule"), verdict.alias("verdict"))
