"""Error expressions: retry classification of processing errors and transfer verdicts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status codes that are always worth retrying.
RETRY_CODES = [408, 425, 429, 499]
# Network failure words that mark a retryable error when no code decides it.
NETWORK_WORDS = [
    "ECONNRESET", "ETIMEDOUT", "ENOTFOUND", "ECONNREFUSED", "EAI_AGAIN", "fetch failed", "socket hang up",
]
# Client errors named in an 'HTTP Error ...' message that are never retried.
FATAL_HTTP_PATTERN = r"(?i)HTTP Error 40(0|1|3|4|10)"

# Smallest media object accepted after a transfer, in bytes (5 MiB).
MIN_MEDIA_BYTES = 5 * 1024 * 1024
TOOL_NAME = "downloader"


def error_code(status_code: Column, sdk_status_code: Column | None, message: Column) -> Column:
    """The error's status, else its SDK status; when that is 0, the digits after 'status ' in the message."""
    sdk = sdk_status_code if sdk_status_code is not None else F.lit(None).cast("int")
    code = F.coalesce(status_code, sdk, F.lit(0))
    from_text = F.regexp_extract(F.coalesce(message, F.lit("")), r"(?i)status ([0-9]+)", 1).try_cast("int")
    return F.when(code == 0, F.coalesce(from_text, F.lit(0))).otherwise(code)


def is_retryable(code: Column, message: Column) -> Column:
    """First matching rule: retry codes, 5xx, other 4xx, fatal 'HTTP Error', network words, else no."""
    msg = F.coalesce(message, F.lit(""))
    network = "(?i)(" + "|".join(NETWORK_WORDS) + ")"
    return (
        F.when(code.isin(RETRY_CODES), True)
        .when(code.between(500, 599), True)
        .when(code.between(400, 499), False)
        .when(msg.rlike(FATAL_HTTP_PATTERN), False)
        .when(msg.rlike(network), True)
        .otherwise(False)
    )


def is_2xx(code: Column) -> Column:
    return F.coalesce(code.between(200, 299), F.lit(False))


def transfer_verdict(bytes_: Column, exit_code: Column, timed_out: Column, status_code: Column) -> Column:
    """no_data, bad_exit, too_small, upload_failed or valid, first match wins."""
    bad_exit = exit_code.isNotNull() & (exit_code != 0)
    return (
        F.when(F.coalesce(timed_out, F.lit(False)) | bytes_.isNull() | (bytes_ == 0), "no_data")
        .when(bad_exit, "bad_exit")
        .when(bytes_ < MIN_MEDIA_BYTES, "too_small")
        .when(status_code.isNotNull() & ~status_code.between(200, 299), "upload_failed")
        .otherwise("valid")
    )


def transfer_message(verdict: Column, bytes_: Column, exit_code: Column, timed_out: Column, error: Column) -> Column:
    """The message that goes with a transfer verdict; NULL for a valid transfer."""
    mib = F.format_number(F.round(bytes_.cast("decimal(20,0)") / F.lit(1048576), 2), 2)
    mib = F.regexp_replace(mib, ",", "")
    no_data = (
        F.when(F.coalesce(timed_out, F.lit(False)), F.lit("Stream timeout"))
        .when(exit_code.isNotNull() & (exit_code != 0), F.format_string("Process exited early (code %d)", exit_code))
        .otherwise(F.lit("Process exited without sending data"))
    )
    return (
        F.when(verdict == "no_data", no_data)
        .when(
            verdict == "bad_exit",
            F.concat(F.format_string(f"{TOOL_NAME} failed (code %d): ", exit_code), F.coalesce(error, F.lit(""))),
        )
        .when(
            verdict == "too_small",
            F.concat(F.lit("Stream finished but file too small ("), mib, F.lit(" MB). Likely a 403 or error page.")),
        )
        .when(verdict == "upload_failed", F.concat(F.lit("[Upload Failed] "), F.coalesce(error, F.lit(""))))
    )
