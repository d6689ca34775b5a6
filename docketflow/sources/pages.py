"""Landed pages: anchors of HTML archive pages and records of paged JSON listings.

Pages are first spread over tasks by snapshot. Both parsers then work inside each page row
with regular expressions, variants and higher-order array functions, so a page never leaves
its task and no shuffle is needed to number anchors or records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketflow import schemas
from docketflow.functions.errors import is_2xx
from docketflow.functions.text import decode_entities, js_trim

# Anchors whose decoded href contains this marker are archive videos (case-sensitive).
VIDEO_LINK_MARKER = "/VideoArchivePlayer?video="

# The inside of a start tag. Quotes count only at the start of a value, so an unquoted value may hold
# them. Possessive repetition (++, *+) never backtracks, so a tag of any length takes constant stack.
_ATTRIBUTES = r"""(?:[^>"'=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+|["'])*+"""
# Comments, scripts and styles in one pattern: whichever starts first hides the others inside it.
_HIDDEN = rf"(?is)<!--.*?(?:-->|$)|<(script|style)\b{_ATTRIBUTES}>.*?(?:</\1\s*>|$)"
_ANCHOR = rf"(?is)<a\b({_ATTRIBUTES})>(.*?)</a\s*>"
_HREF = r"""(?is)(?:^|[\s"'])href\s*=\s*(?:"([^"]*+)"|'([^']*+)'|([^\s"'>][^\s>]*+))"""
_TAG = r"(?s)<[^>]*>"


def _spread(pages: DataFrame) -> DataFrame:
    """The same pages over many tasks, those of a snapshot together.

    Pages compress well and are slow to parse, so a small file may hold work for many tasks. With their number
    given, adaptive execution doesn't merge them again by their compressed size.
    """
    return pages.repartition(int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")), "snapshot_id")


def archive_page_ok(pages: DataFrame) -> Column:
    return is_2xx(pages["http_status"]) & F.coalesce(pages["html"] != F.lit(""), F.lit(False))


def archive_page_errors(pages: DataFrame) -> DataFrame:
    """One error row per failed archive page (bad status or empty body)."""
    return pages.filter(~archive_page_ok(pages)).select(
        "state", "source", "snapshot_id", "fetched_at", "http_status",
        F.when(~is_2xx(F.col("http_status")), F.format_string("HTTP status %s", F.col("http_status").cast("string")))
        .otherwise(F.lit("Empty page body")).alias("error"),
    )


def _href(attrs: Column) -> Column:
    return F.concat(
        F.regexp_extract(attrs, _HREF, 1), F.regexp_extract(attrs, _HREF, 2), F.regexp_extract(attrs, _HREF, 3)
    )


def archive_links(pages: DataFrame, keep_blank: bool = False) -> DataFrame:
    """Video anchors of successful archive pages, numbered in document order.

    Comments, scripts and styles are removed first; tags and attribute names may be
    in any case and attribute values in any quoting. `position` counts every video
    anchor of the page; rows whose trimmed text is empty are then dropped.
    """
    ok = _spread(pages.filter(archive_page_ok(pages)))
    clean = F.regexp_replace(F.col("html"), _HIDDEN, "")
    raw = F.arrays_zip(
        F.regexp_extract_all(clean, F.lit(_ANCHOR), 1).alias("attrs"),
        F.regexp_extract_all(clean, F.lit(_ANCHOR), 2).alias("inner"),
    )
    # Decode each href, keep video anchors, then number them: all within the page's row.
    decoded = F.transform(raw, lambda a: F.struct(decode_entities(_href(a["attrs"])).alias("href"), a["inner"].alias("inner")))
    video = F.filter(decoded, lambda a: a["href"].contains(VIDEO_LINK_MARKER))
    exploded = ok.select(
        "state", "source", "snapshot_id", "fetched_at", F.posexplode(video).alias("pos", "a")
    ).select(
        "state", "source", "snapshot_id", "fetched_at", (F.col("pos") + 1).cast("int").alias("position"),
        F.col("a.href").alias("href"), F.col("a.inner").alias("inner"),
    )
    text = js_trim(decode_entities(F.regexp_replace(F.col("inner"), _TAG, "")))
    out = exploded.select("state", "source", "snapshot_id", "fetched_at", "position", "href", text.alias("link_text"))
    if not keep_blank:
        out = out.filter(F.col("link_text") != F.lit(""))
    return out


# A number outside strings that isn't a key.
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?(?![0-9]|\s*:)"


def quote_numbers(body: Column) -> Column:
    """A JSON text whose numbers are strings, so that parsing keeps their spelling (``6474.50``, ``1e3``).

    Escaped backslashes and quotes are set aside first, so a string ends at the next quote. A body with the control
    characters that mark them, which no valid JSON text holds, stays as it is.
    """
    plain = F.replace(F.replace(body, F.lit("\\\\"), F.lit("\x03")), F.lit('\\"'), F.lit("\x02"))
    marked = F.regexp_replace(plain, f'("[^"]*+")|({_NUMBER})', "$1\x01$2\x01")
    quoted = F.replace(F.replace(marked, F.lit("\x01\x01"), F.lit("")), F.lit("\x01"), F.lit('"'))
    restored = F.replace(F.replace(quoted, F.lit("\x02"), F.lit('\\"')), F.lit("\x03"), F.lit("\\\\"))
    return F.when(body.rlike(r"[\x01-\x03]"), body).otherwise(restored)


def listing_pages_classified(pages: DataFrame) -> DataFrame:
    """Listing pages with their outcome: 'failed', 'empty' or 'ok', record count and record array.

    A page fails on a status outside 200-299, a NULL body or a body that is not a
    JSON object. An object without a record array is an empty page. Each body is
    parsed once, into a variant; records stay variants until their fields are read.
    """
    parsed = _spread(pages).withColumn("doc", F.try_parse_json(quote_numbers(F.col("body"))))
    is_object = F.try_variant_get(F.col("doc"), "$", "map<string,variant>").isNotNull()
    failed = ~is_2xx(F.col("http_status")) | F.col("body").isNull() | ~F.coalesce(is_object, F.lit(False))
    records = F.when(~failed, F.try_variant_get(F.col("doc"), "$.allFiles", "array<variant>"))
    flagged = parsed.select(
        "state", "source", "snapshot_id", "page", "fetched_at", "http_status",
        failed.alias("_failed"), records.alias("records"),
    )
    n = F.coalesce(F.size("records"), F.lit(0))
    n = F.when(n < 0, F.lit(0)).otherwise(n)
    return flagged.select(
        "state", "source", "snapshot_id", "page", "fetched_at", "http_status",
        F.when(F.col("_failed"), "failed").when(n == 0, "empty").otherwise("ok").alias("outcome"),
        F.when(F.col("_failed"), F.lit(0)).otherwise(n).cast("int").alias("n_records"),
        "records",
    )


def listing_records(classified: DataFrame) -> DataFrame:
    """One row per record of every non-failed listing page, position 1-based in its array.

    Fields are read as JSON text: a missing field or JSON null gives NULL, a number its text as written.
    """
    exploded = classified.filter(F.col("outcome") != "failed").select(
        "state", "source", "snapshot_id", "page", "fetched_at", F.posexplode("records").alias("pos", "rec")
    )
    fields = [F.try_variant_get(F.col("rec"), path, "string").alias(name) for name, path in schemas.LISTING_RECORD_FIELDS]
    return exploded.select(
        "state", "source", "snapshot_id", "page", "fetched_at", (F.col("pos") + 1).cast("int").alias("position"), *fields
    )
