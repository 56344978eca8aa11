"""Daily tables as CSV files, one per city.

A file is named after its city (``<City>.csv``) and has a header row.  The readers take
the city from the file name and match columns by header name, so files with other column
orders, or without some columns, read correctly.
"""

from __future__ import annotations

import datetime as dt
import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.functions.parsing import file_city, iso_date, scanned_file_name
from airlens.session import remove_own, replace_file, subfolders, visible_files
from airlens.sources.schemas import DAILY_STATS, WEATHER_MEASURES

# Columns of the two daily kinds, after the date column.
KINDS = {"pollution": DAILY_STATS, "weather": WEATHER_MEASURES}


def _cells(spark: SparkSession, folder: str, wanted: list[str]) -> DataFrame:
    """Every data line of the ``*.csv`` files of ``folder``: ``_file`` and the ``wanted`` columns as text.

    A file is one row while its header is matched to its lines; it holds one city's days.
    Columns that a file lacks, and empty fields, are NULL.  Fields hold no commas.
    """
    files = spark.read.text(folder, wholetext=True, pathGlobFilter="*.csv")
    lines = F.split(F.regexp_replace("value", "^\uFEFF", ""), r"\r?\n")
    header = F.transform(F.split(F.get(lines, F.lit(0)), ","), lambda c: F.btrim(c, F.lit('" ')))
    rows = files.select(
        scanned_file_name(F.col("_metadata.file_name")).alias("_file"), header.alias("_header"),
        F.explode(F.slice(lines, F.lit(2), F.greatest(F.size(lines) - 1, F.lit(0)))).alias("_line")).where("_line <> ''")
    cells = F.transform(F.split("_line", ",", -1), lambda c: F.nullif(F.btrim(c, F.lit('"')), F.lit("")))

    def cell(name: str) -> Column:
        return F.get("_cells", (F.array_position("_header", name) - 1).cast("int")).alias(name)

    return rows.select("_file", "_header", cells.alias("_cells")).select("_file", *[cell(c) for c in wanted])


def exact_city(file_name: Column) -> Column:
    """The city whose file ``write_daily_csv`` gave this name."""
    return F.replace(F.regexp_replace(file_name, r"\.csv$", ""), F.lit("%2F"), F.lit("/"))


def read_daily_csv(spark: SparkSession, folder: str, kind: str, start: dt.date | None = None,
                   end: dt.date | None = None, exact_names: bool = False) -> DataFrame:
    """All daily files of ``kind`` in ``folder`` as (city, date, measures...).

    The date range, when given, includes both ends.  Empty fields are NULL; a field that
    is no number is an error.  File names may be URL-encoded, unless ``exact_names``, for
    files that ``write_daily_csv`` wrote.
    """
    if kind not in KINDS:
        raise ValueError(f"unknown kind {kind!r}; expected one of {sorted(KINDS)}")
    raw = _cells(spark, folder, ["date", *KINDS[kind]])
    out = raw.select(
        (exact_city if exact_names else file_city)(F.col("_file")).alias("city"), iso_date(F.col("date")).alias("date"),
        *[F.col(m).cast("double").alias(m) for m in KINDS[kind]])
    if start is not None:
        out = out.where(F.col("date") >= F.lit(start))
    if end is not None:
        out = out.where(F.col("date") <= F.lit(end))
    return out


def read_legacy_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Older ``ID,Date,...`` daily files whose pollutant columns vary by file.

    A file without PM2.5 gives NULL PM2.5 columns.
    """
    return _cells(spark, folder, ["ID", "Date", *DAILY_STATS]).select(
        file_city(F.col("_file")).alias("city"), iso_date(F.col("Date")).alias("date"),
        *[F.col(c).cast("double").alias(c) for c in DAILY_STATS], F.col("ID").cast("bigint").alias("id"))


def write_daily_csv(daily: DataFrame, folder: str) -> None:
    """Writes ``<city>.csv`` for every city of ``daily``: date and measures, in order of dates.

    Names are exact, whatever case, accents and spaces they have; only a slash, which no
    file name can hold, becomes ``%2F``.  Spark writes all files in parallel into a folder of
    its own; each then replaces the city's earlier file in one step.  Files of other cities
    stay.  Rows without a city are left out.
    """
    spark, stage = daily.sparkSession, f"{folder.rstrip('/')}/_writing-{uuid.uuid4().hex}"
    (daily.where("city IS NOT NULL").repartition("city").sortWithinPartitions("city", "date")
     .write.option("header", True).option("maxRecordsPerFile", 0).partitionBy("city").csv(stage))
    for part in subfolders(spark, stage):
        # Spark writes special characters of partition values as %XX.
        city = unquote(part.rsplit("/", 1)[1].removeprefix("city="))
        [written] = visible_files(spark, part)
        replace_file(spark, written, f"{folder.rstrip('/')}/{city.replace('/', '%2F')}.csv")
    remove_own(spark, stage)
