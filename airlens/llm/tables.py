"""Input tables and intermediate tables of the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.session import remove_own, run_dir

BATCH_BYTES = 4 << 20


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written to a new folder in shared storage and read back.

    This cuts the lineage: a lost executor costs the running stage, not the
    steps before it.  Meanwhile rows go to Python in batches of about ``BATCH_BYTES``,
    since each is held several times over.
    """
    return _written(frame, run_dir(frame.sparkSession, name))


@contextmanager
def held(frame: DataFrame, name: str) -> Iterator[DataFrame]:
    """``frame`` as ``saved`` gives it, for as long as a ``with`` block runs."""
    path = run_dir(frame.sparkSession, name)
    try:
        yield _written(frame, path)
    finally:
        remove_own(frame.sparkSession, path)


def _written(frame: DataFrame, path: str) -> DataFrame:
    spark = frame.sparkSession
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, BATCH_BYTES)
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(setting, before)
    return spark.read.schema(frame.schema).parquet(path)


def unused(frame: DataFrame, *names: str) -> list[str]:
    """``names``, each with underscores before it until ``frame`` has no such column."""
    taken = {c.lower() for c in frame.columns}
    free = []
    for name in names:
        while name.lower() in taken:
            name = "_" + name
        free.append(name)
    return free


def sent_whole(frame: DataFrame, row_bytes: int, most: int = 32 << 20) -> DataFrame:
    """A written table, marked for broadcast if its rows fit into ``most`` bytes.

    A larger one is left to Spark's usual choice of join.
    """
    return F.broadcast(frame) if frame.count() * row_bytes <= most else frame
