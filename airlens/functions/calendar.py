"""Calendar features of a date column, all as native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English month names in calendar order (index 0 is January); the
# model's dummy columns are named after them.
MONTH_NAMES = [
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
]


def month(date: Column) -> Column:
    """Month number 1-12."""
    return F.month(date).cast("int")


def month_string(date: Column) -> Column:
    """Full English month name; NULL for a NULL date.

    ``date_format(.., 'MMMM')`` formats with the US locale, unlike
    ``monthname``, which abbreviates.
    """
    return F.date_format(date, "MMMM")


def weekday(date: Column) -> Column:
    """Weekday with Monday = 0 ... Sunday = 6 (not ``dayofweek``, where Sunday = 1)."""
    return F.weekday(date).cast("int")


def is_weekend(date: Column) -> Column:
    """1 on Saturday and Sunday, else 0; NULL for a NULL date."""
    return (F.weekday(date) >= 5).cast("int")


def with_calendar(df, date_col: str = "date"):
    """Add ``month``, ``month_string``, ``day`` and ``is_weekend`` from ``date_col``.

    Same expressions as the functions above, each built as one SQL expression.
    """
    return df.withColumns(
        {
            "month": F.expr(f"CAST(month({date_col}) AS INT)"),
            "month_string": F.expr(f"date_format({date_col}, 'MMMM')"),
            "day": F.expr(f"CAST(weekday({date_col}) AS INT)"),
            "is_weekend": F.expr(f"CAST(weekday({date_col}) >= 5 AS INT)"),
        }
    )
