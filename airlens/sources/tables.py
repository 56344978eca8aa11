"""Readers for the landed input tables.

Every fixed-schema table is read with its explicit schema, so a file that
drifts fails loudly instead of changing types downstream, and Catalyst can
prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from airlens.sources import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``base_dir``."""
    path = table_path(base_dir, name)
    schema = schemas.FIXED.get(name)
    if schema is not None:
        return spark.read.schema(schema).parquet(path)
    return spark.read.parquet(path)


def read_wide(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a wide yearly demographic table: ``year`` plus one column per place."""
    df = spark.read.parquet(table_path(base_dir, name))
    if "year" not in df.columns:
        raise ValueError(f"{name} has no year column")
    return df.withColumn("year", df["year"].cast(T.IntegerType()))


class Tables:
    """Lazy accessor for the input tables of one folder.

    Each table is read once per accessor, and derived tables a job uses
    twice (such as the resolved city positions) are kept with
    ``derived``, so one job builds each sub-plan once and Spark can reuse
    its exchanges.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        frames = self.__dict__.setdefault("_frames", {})
        if name not in frames:
            if name in schemas.WIDE:
                frames[name] = read_wide(self.spark, self.base_dir, name)
            else:
                frames[name] = read_table(self.spark, self.base_dir, name)
        return frames[name]

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)

    def derived(self, key: str, build) -> DataFrame:
        """The DataFrame ``build(self)`` made once under ``key``."""
        frames = self.__dict__.setdefault("_frames", {})
        name = f"derived:{key}"
        if name not in frames:
            frames[name] = build(self)
        return frames[name]
