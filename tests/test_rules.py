"""Golden cases for slugs, hearing dates, retry classes, transfer verdicts and durations."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from docketflow.functions.dates import hearing_date
from docketflow.functions.errors import error_code, is_retryable, transfer_message, transfer_verdict
from docketflow.functions.text import drop_first_mp4, js_trim, shorten, slug


def one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


@pytest.mark.parametrize(
    "title, expected",
    [
        ("Agriculture & Forestry!", "mi-house-agriculture-forestry-2025-12-23"),
        ("Comité Général", "mi-house-comite-general-2025-12-23"),
        ("a_b.c -- d", "mi-house-abc-d-2025-12-23"),
        ("Straße", "mi-house-strae-2025-12-23"),
        ("-x-", "mi-house--x--2025-12-23"),
        ("!!!", "mi-house--2025-12-23"),
        (None, "mi-house--2025-12-23"),
        ("  Tab\tand nbsp  ", "mi-house-tab-and-nbsp-2025-12-23"),
    ],
)
def test_slug(spark, title, expected):
    ts = dt.datetime(2025, 12, 23, 15, 0, tzinfo=dt.timezone.utc)
    got = one(spark, slug(F.lit("MI"), F.lit("House"), F.col("t"), F.col("d")), [(title, ts)], "t string, d timestamp")
    assert got == [expected]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("Wednesday, March 5, 2025", dt.date(2025, 3, 5)),
        ("February 31, 2025", dt.date(2025, 3, 3)),
        ("March 0, 2025", dt.date(2025, 2, 28)),
        ("MARCH 5, 2025", dt.date(2025, 3, 5)),
        ("Mar 5, 2025", None),
        ("March 5 2025", None),
        ("Hearing\nMarch 5, 2025", None),
        ("Marchy 7, 2024 and April 1, 2020", dt.date(2024, 3, 7)),
        ("xMarch 5, 2025", None),
        ("March\n5, 2025", None),
        ("On March 5, 2025\nand April 1, 2020", dt.date(2025, 3, 5)),
        ("", None),
        (None, None),
    ],
)
def test_hearing_date(spark, text, expected):
    assert one(spark, hearing_date(F.col("t")), [(text,)], "t string") == [expected]


@pytest.mark.parametrize(
    "code, message, expected",
    [
        (429, "slow down", True),
        (503, "unavailable", True),
        (404, "ECONNRESET", False),
        (302, "socket hang up", True),
        (None, "failed with Status 502", True),
        (None, "HTTP Error 403, then ETIMEDOUT", False),
        (None, "HTTP Error 410, then ETIMEDOUT", True),
        (None, "Retryable HTTP error 503 for x", False),
        (None, "Stream timeout", False),
        (None, None, False),
        (0, "status 408", True),
    ],
)
def test_retry_class(spark, code, message, expected):
    expr = is_retryable(error_code(F.col("c"), None, F.col("m")), F.col("m"))
    assert one(spark, expr, [(code, message)], "c int, m string") == [expected]


@pytest.mark.parametrize(
    "nbytes, exit_code, timed_out, status, verdict, message",
    [
        (5242879, 0, False, None, "too_small", "Stream finished but file too small (5.00 MB). Likely a 403 or error page."),
        (5242880, 0, False, None, "valid", None),
        (None, 2, False, None, "no_data", "Process exited early (code 2)"),
        (0, None, False, None, "no_data", "Process exited without sending data"),
        (9000000, 0, True, None, "no_data", "Stream timeout"),
        (9000000, 1, False, None, "bad_exit", "downloader failed (code 1): boom"),
        (9000000, 0, False, 403, "upload_failed", "[Upload Failed] boom"),
        (1048576, 0, False, None, "too_small", "Stream finished but file too small (1.00 MB). Likely a 403 or error page."),
    ],
)
def test_transfer_verdict(spark, nbytes, exit_code, timed_out, status, verdict, message):
    df = spark.createDataFrame([(nbytes, exit_code, timed_out, status, "boom")],
                               "b bigint, e int, t boolean, s int, err string")
    v = transfer_verdict(F.col("b"), F.col("e"), F.col("t"), F.col("s"))
    out = df.select(v.alias("v")).select("v", transfer_message(F.col("v"), F.lit(nbytes).cast("bigint"), F.lit(exit_code).cast("int"),
                                                               F.lit(timed_out), F.lit("boom")).alias("m")).first()
    assert (out.v, out.m) == (verdict, message)


def test_text_helpers(spark):
    rows = [("a.mp4.b.mp4", "  x \t", "x" * 41, "x" * 40)]
    df = spark.createDataFrame(rows, "t string, w string, l string, k string")
    r = df.select(drop_first_mp4(F.col("t")), js_trim(F.col("w")), shorten(F.col("l"), 40), shorten(F.col("k"), 40)).first()
    assert r[0] == "a.b.mp4"
    assert r[1] == "x"
    assert r[2] == "x" * 37 + "..."
    assert r[3] == "x" * 40
