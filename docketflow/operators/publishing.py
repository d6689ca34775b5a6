"""What readers get: finished hearings with their transcripts, the places of words and phrases in them, and rising words."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketflow.functions.text import JS_SPACE, is_blank
from docketflow.operators.media import OBJECT_KEYS_SQL, object_key
from docketflow.sources.tables import distinct_videos

TERM = r"[\p{L}\p{M}\p{N}]+"


def hearing_export(videos: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Every completed video that has a transcript with text, joined with the latest such transcript.

    The latest transcript is chosen on narrow rows; texts are then read for the chosen ones only.
    """
    done = distinct_videos(
        videos.filter(F.col("status") == "completed"), "state", "source", "hearing_date", "title", "slug", "video_page_url"
    )
    latest = transcripts.filter(~is_blank(F.col("text"))).groupBy("video_id").agg(
        F.max(F.struct("created_at", "id")).alias("t")
    ).select(F.col("video_id").alias("id"), F.col("t.id").alias("transcript_id"))
    chosen = done.join(latest, "id")
    texts = transcripts.select(F.col("id").alias("transcript_id"), "provider", "language", "text")
    return chosen.join(texts, "transcript_id").select(
        "id", "state", "source", F.to_date("hearing_date").alias("hearing_day"), "title", "slug", "video_page_url",
        object_key(F.col("state"), F.col("source"), F.col("slug"), F.col("hearing_date")).alias("media_key"),
        "transcript_id", "provider", "language", "text",
    )


def transcript_index(hearings: DataFrame) -> DataFrame:
    """Per term and hearing, the term's places in the text, counted in terms from 1.

    A term is a run of letters, combining marks and digits in lower case. All terms of a text are in one
    task before the shuffle, so places are gathered there and only one row per term and hearing moves.
    """
    terms = hearings.select("id", F.posexplode(F.regexp_extract_all("text", F.lit(TERM), F.lit(0))).alias("pos", "term"))
    return terms.groupBy(F.lower("term").alias("term"), "id").agg(
        F.sort_array(F.collect_list((F.col("pos") + 1).cast("int"))).alias("positions")
    ).select("term", "id", F.size("positions").alias("occurrences"), "positions")


def _terms(text: Column) -> Column:
    """The terms of a text in reading order with a blank between them; terms themselves hold none."""
    return F.lower(F.array_join(F.regexp_extract_all(text, F.lit(TERM), F.lit(0)), " "))


def phrase_search(hearings: DataFrame, phrases: Iterable[str], around: int = 8) -> DataFrame:
    """Per watched phrase and hearing that says it: how often, the first place, and `around` terms on both sides as written.

    Phrases and texts are compared term by term, as in `transcript_index`; places may overlap. A phrase without terms finds
    nothing. Texts never leave their task: each is searched for all phrases at once, and only hits are looked at closely.
    """
    watched = F.array(*[F.struct(F.lit(p).alias("phrase"), _terms(F.lit(p)).alias("terms")) for p in dict.fromkeys(phrases)])
    watched = watched.cast("array<struct<phrase:string,terms:string>>")
    texts = hearings.select("id", "state", "source", "hearing_day", "text", _terms(F.col("text")).alias("terms"))
    said = F.concat(F.lit(" "), "terms", F.lit(" "))
    hit = F.filter(watched, lambda p: (p["terms"] != "") & said.contains(F.concat(F.lit(" "), p["terms"], F.lit(" "))))
    hits = texts.withColumn("hit", F.explode(hit)).select(
        "*", F.split("terms", " ").alias("all"), F.split("hit.terms", " ").alias("wanted"),
        F.regexp_extract_all("text", F.lit(TERM + TERM.replace("[", "[^").replace("+", "*")), F.lit(0)).alias("written"),
        F.regexp_extract_all("text", F.lit(TERM), F.lit(0)).alias("bare"),
    )
    length = F.size("wanted")
    starts = F.sequence(F.lit(1), F.size("all") - length + 1)
    found = hits.withColumn("places", F.filter(starts, lambda i: F.slice("all", i, length) == F.col("wanted")))
    first = F.get("places", F.lit(0))
    start, end = F.greatest(first - around, F.lit(1)), F.least(first + length - 1 + around, F.size("all"))
    # Terms with what follows them, but nothing after the last one.
    excerpt = F.concat(F.array_join(F.slice("written", start, end - start), ""), F.element_at("bare", end))
    return found.select(
        F.col("hit.phrase").alias("phrase"), "id", "state", "source", "hearing_day",
        F.size("places").alias("occurrences"), first.alias("first_position"), excerpt.alias("excerpt"),
    )


def rising_terms(hearings: DataFrame, top: int = 20) -> DataFrame:
    """Per lane and month, the `top` terms whose share of hearings grew most over that of the 12 months before.

    Within a lane and month both shares have fixed denominators, so growth is compared as a whole number, exactly.
    Texts are reduced to their different terms before the shuffle; a term has at most one row a month after it.
    """
    lane = ["state", "source"]
    dated = hearings.filter(F.col("hearing_day").isNotNull())
    dated = dated.withColumn("m", F.year("hearing_day") * 12 + F.month("hearing_day"))

    def year_before(*keys: str) -> Column:
        return F.coalesce(F.sum("n").over(Window.partitionBy(*keys).orderBy("m").rangeBetween(-12, -1)), F.lit(0))

    months = dated.groupBy(*lane, "m").agg(F.count("*").alias("n"), F.min(F.trunc("hearing_day", "month")).alias("month"))
    months = months.withColumn("all_before", year_before(*lane)).filter("all_before > 0").withColumnRenamed("n", "all")
    terms = dated.select(*lane, "m", F.explode(F.array_distinct(F.split(_terms(F.col("text")), " "))).alias("term")).filter("term <> ''")
    counts = terms.groupBy(*lane, "m", "term").agg(F.count("*").alias("n")).withColumn("before", year_before(*lane, "term"))
    grown = counts.join(months, [*lane, "m"]).withColumn("growth", F.col("n") * F.col("all_before") - F.col("before") * F.col("all"))
    order = Window.partitionBy(*lane, "month").orderBy(F.desc("growth"), "term")
    ranked = grown.filter("growth > 0").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.select(
        *lane, "month", "rank", "term", F.col("n").alias("hearings"),
        (F.col("n") / F.col("all")).alias("share"), (F.col("before") / F.col("all_before")).alias("share_before"),
    )


HEARING_EXPORT_SQL = f"""
WITH latest AS (
  SELECT * FROM transcripts WHERE regexp_replace(text, '{JS_SPACE}', '', 'g') <> ''
  QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY created_at DESC NULLS LAST, id DESC) = 1)
SELECT v.id, v.state, v.source, CAST(v.hearing_date AT TIME ZONE 'UTC' AS DATE) AS hearing_day, v.title, v.slug,
       v.video_page_url, k.key AS media_key, t.id AS transcript_id, t.provider, t.language, t.text
FROM (SELECT DISTINCT * FROM videos WHERE status = 'completed') v
JOIN latest t ON t.video_id = v.id LEFT JOIN ({OBJECT_KEYS_SQL}) k ON k.id = v.id
"""

RISING_TERMS_SQL = f"""
WITH hearings AS (SELECT *, date_trunc('month', hearing_day)::DATE AS month FROM ({HEARING_EXPORT_SQL}) WHERE hearing_day IS NOT NULL),
totals AS (SELECT state, source, month, count(*) AS n FROM hearings GROUP BY ALL),
said AS (SELECT state, source, month, term, count(DISTINCT id) AS n
         FROM (SELECT state, source, month, id, lower(unnest(regexp_extract_all(text, '{TERM}'))) AS term FROM hearings) GROUP BY ALL),
shares AS (
  SELECT s.state, s.source, s.month, s.term, s.n AS hearings, t.n AS total,
         (SELECT sum(b.n) FROM totals b WHERE b.state = s.state AND b.source = s.source
            AND b.month < s.month AND b.month >= s.month - INTERVAL 12 MONTH) AS total_before,
         coalesce((SELECT sum(b.n) FROM said b WHERE b.state = s.state AND b.source = s.source AND b.term = s.term
            AND b.month < s.month AND b.month >= s.month - INTERVAL 12 MONTH), 0) AS before
  FROM said s JOIN totals t USING (state, source, month))
SELECT state, source, month, row_number() OVER (PARTITION BY state, source, month
         ORDER BY hearings * total_before - before * total DESC, term) AS rank,
       term, hearings, hearings / total AS share, before / total_before AS share_before
FROM shares WHERE hearings * total_before > before * total QUALIFY rank <= 20
"""
