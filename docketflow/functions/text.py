"""String expressions: whitespace, slugs, titles, HTML entities. All run JVM-side."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# JavaScript's whitespace class (what `trim()` and `\s` cover), written for Java regexes.
JS_SPACE = (
    r"[\t\n\x0B\f\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]"
)
_JS_SPACE_INNER = JS_SPACE[1:-1]


def js_trim(col: Column) -> Column:
    """Trim JavaScript whitespace (tabs, newlines, NBSP and Unicode spaces) from both ends."""
    return F.regexp_replace(col, rf"^{JS_SPACE}+|{JS_SPACE}+$", "")


def is_blank(col: Column) -> Column:
    """True when NULL or empty after JavaScript trimming."""
    return F.coalesce(js_trim(col) == F.lit(""), F.lit(True))


def first_line(col: Column) -> Column:
    """Text up to the first CR or LF."""
    return F.regexp_extract(col, r"^([^\r\n]*)", 1)


def drop_first_mp4(col: Column) -> Column:
    """Remove only the first '.mp4' of the text."""
    return F.regexp_replace(col, r"(?s)^(.*?)\.mp4", "$1")


def shorten(col: Column, limit: int) -> Column:
    """Keep text of at most `limit` code points; longer text becomes its head plus '...'."""
    return F.when(F.length(col) > limit, F.concat(F.substring(col, 1, limit - 3), F.lit("..."))).otherwise(col)


@lru_cache(maxsize=1)
def _accent_table() -> tuple[str, str]:
    """Characters whose canonical decomposition, less combining marks, is one ASCII letter or digit.

    Built from the Unicode database when the plan is made, so the table follows the rule,
    not a hand-typed list.
    """
    src, dst = [], []
    for code in range(0x80, 0x30000):
        ch = chr(code)
        decomposed = unicodedata.normalize("NFD", ch)
        base = "".join(c for c in decomposed if not unicodedata.combining(c))
        if base != ch and len(base) == 1 and base.isascii() and base.isalnum():
            src.append(ch)
            dst.append(base.lower())
    return "".join(src), "".join(dst)


def fold_accents(col: Column) -> Column:
    src, dst = _accent_table()
    return F.translate(col, src, dst)


def slug_part(title: Column) -> Column:
    """Title part of a slug: lower case, accents folded, only a-z, 0-9 and single hyphens.

    Deletes every other character (underscores and dots included), trims, turns
    whitespace runs into '-' and collapses runs of '-'. Leading and trailing
    hyphens survive.
    """
    t = fold_accents(F.lower(F.coalesce(title, F.lit(""))))
    t = F.regexp_replace(t, rf"[^a-z0-9{_JS_SPACE_INNER}-]", "")
    t = js_trim(t)
    t = F.regexp_replace(t, rf"{JS_SPACE}+", "-")
    return F.regexp_replace(t, r"-+", "-")


def slug(state: Column, source: Column, title: Column, hearing_date: Column) -> Column:
    """state-source-title-yyyy-MM-dd in lower case, from the UTC date of `hearing_date`."""
    return F.concat_ws(
        "-", F.lower(state), F.lower(source), slug_part(title), F.date_format(hearing_date, "yyyy-MM-dd")
    )


# Numeric references beyond U+10FFFF, the last code point.
_NO_CODE_POINT = (
    "&#(?:0*+(?:[0-9]{8,}|[2-9][0-9]{6}|1(?:[2-9][0-9]{5}|1(?:[2-9][0-9]{4}|1(?:[5-9][0-9]{3}|4(?:[2-9][0-9]{2}|1(?:[2-9][0-9]|1[2-9]))))))"
    "|[xX]0*+(?:[0-9a-fA-F]{7,}|[2-9a-fA-F][0-9a-fA-F]{5}|1[1-9a-fA-F][0-9a-fA-F]{4}));?"
)


def decode_entities(col: Column) -> Column:
    """Decode HTML character references (named and numeric); numbers that are no code point give U+FFFD."""
    valid = F.regexp_replace(col, _NO_CODE_POINT, "\ufffd")
    decoded = F.try_reflect(F.lit("org.apache.commons.text.StringEscapeUtils"), F.lit("unescapeHtml4"), valid)
    return F.coalesce(decoded, valid)
