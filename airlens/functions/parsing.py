"""Parsing of text fields from the landed files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Local wall-clock time with its UTC offset, e.g. 2021-01-01T21:00:00-05:00.
LOCAL_TIME_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}$"


def local_time_denotes_sql(ts_local: str, ts_utc: str) -> str:
    """SQL text of ``local_time_denotes`` over the named columns."""
    return (f"coalesce(CASE WHEN {ts_local} RLIKE '{LOCAL_TIME_PATTERN}' "
            f"THEN try_cast({ts_local} AS TIMESTAMP) END = {ts_utc}, false)")


def local_time_denotes(ts_local: Column, ts_utc: Column) -> Column:
    """True when a ``yyyy-MM-ddTHH:mm:ss+hh:mm`` string denotes the instant ``ts_utc``.

    The pattern check fixes the shape (so an offset is always present and
    the session time zone never applies); a plain cast then reads the
    instant, which is much cheaper per row than a pattern-based parser and
    NULL for impossible dates or times.  False for a NULL, malformed or
    offset-less string; never NULL.
    """
    instant = F.when(ts_local.rlike(LOCAL_TIME_PATTERN), ts_local.try_cast("timestamp"))
    return F.coalesce(instant == ts_utc, F.lit(False))


def local_date(ts_local: Column) -> Column:
    """The calendar date written in the first ten characters of a local time string.

    A plain cast (NULL for an impossible date such as 02-30) is several times
    cheaper per row than a pattern-based parse; callers check the shape.
    """
    return F.substring(ts_local, 1, 10).try_cast("date")


def iso_date(text: Column) -> Column:
    """``yyyy-MM-dd`` text to a date; NULL when it does not parse."""
    return F.when(
        text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd")
    )


def file_city(file_name: Column) -> Column:
    """City name from a stored file path: last segment, no ``.csv``, %XX decoded as UTF-8.

    A name that is not validly encoded is taken as it stands.
    """
    base = F.regexp_extract(file_name, r"([^/]*)$", 1)
    stem = F.regexp_replace(base, r"\.csv$", "")
    # url_decode also turns '+' into a space; protect literal plus signs first.
    return F.coalesce(F.try_url_decode(F.regexp_replace(stem, r"\+", "%2B")), stem)


def scanned_file_name(metadata_file_name: Column) -> Column:
    """The on-disk file name from ``_metadata.file_name``, which Spark gives URI-encoded."""
    return F.try_url_decode(F.regexp_replace(metadata_file_name, r"\+", "%2B"))


def compact_date(text: Column) -> Column:
    """``ddMMyyyy`` text (such as 11072021) to a date; NULL when it does not parse."""
    return F.when(text.rlike("^[0-9]{8}$"), F.try_to_date(text, "ddMMyyyy"))


def local_day(instant: Column, timezone: Column) -> Column:
    """Calendar day of an instant in an IANA zone, whatever the session time zone."""
    wall = F.convert_timezone(F.lit("UTC"), timezone, F.to_timestamp_ntz(
        F.date_format(F.from_utc_timestamp(instant, F.lit("UTC")), "yyyy-MM-dd HH:mm:ss")))
    return F.to_date(wall)
