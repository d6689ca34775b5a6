"""Date expressions: English hearing dates in link text and ISO listing dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from docketflow.functions.text import JS_SPACE

# Full English month names, January to December.
MONTHS = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]

# A month name at a word start, optional trailing letters, whitespace, a one- or two-digit
# day, a comma, whitespace and a four-digit year; matched within the first line only.
_HEARING_DATE = (
    r"(?i)(?<![A-Za-z0-9_])(" + "|".join(MONTHS) + r")[a-z]*"
    + JS_SPACE + r"+([0-9]{1,2})," + JS_SPACE + r"+([0-9]{4})"
)


_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})\z"


def hearing_date(text: Column) -> Column:
    """First 'Month D, YYYY' date of the text as a date, or NULL.

    The month is looked up ignoring case. The date is January 1 of the year plus
    (month - 1) months plus (day - 1) days, so day overflow rolls forward.
    """
    line = F.regexp_extract(text, r"^([^\n\r\u2028\u2029]*)", 1)
    month_name = F.lower(F.regexp_extract(line, _HEARING_DATE, 1))
    day = F.regexp_extract(line, _HEARING_DATE, 2)
    year = F.regexp_extract(line, _HEARING_DATE, 3)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), month_name)
    start = F.make_date(year.try_cast("int"), F.lit(1), F.lit(1))
    shifted = F.date_add(F.add_months(start, (month - 1).cast("int")), day.try_cast("int") - 1)
    return F.when(month_name != F.lit(""), shifted)


def midnight_utc(day: Column) -> Column:
    """A date as the zone-aware instant of its UTC midnight."""
    return F.to_timestamp(day)


def iso_instant(text: Column) -> Column:
    """An ISO-8601 instant: a date, a time and 'Z' or an offset. Anything else, or a date that does not exist, is NULL."""
    whole = F.regexp_replace(text, r"^([^T]*T[0-9]{2}:[0-9]{2})(?=Z|[+-])", "$1:00")
    return F.when(whole.rlike(_INSTANT), F.try_to_timestamp(whole))


def effective_listing_date(date_text: Column, original_text: Column) -> Column:
    """`date`, else `original_date` (empty strings count as missing), as an instant."""
    chosen = F.coalesce(
        F.when(date_text != F.lit(""), date_text), F.when(original_text != F.lit(""), original_text)
    )
    return iso_instant(chosen)
