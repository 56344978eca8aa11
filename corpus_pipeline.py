"""From raw documents to training shards, one written table per stage.

Bad documents go, then near duplicates, then documents that hold benchmark
passages; languages are brought to their target shares, and the rest is shuffled
into shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airlens.llm.contamination import without_passages
from airlens.llm.jobs import LANGUAGE_SHARES, labelled_languages
from airlens.llm.mixing import mixed, mixing_rates
from airlens.llm.near_duplicates import without_near_duplicates
from airlens.llm.sharding import shuffle_into_shards
from airlens.llm.site_quality import keep_good
from airlens.llm.tables import BATCH_BYTES, saved, table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects.

    From here on the session sends rows to Python in batches of ``BATCH_BYTES``: texts are
    rated while this stage is written, and a batch is held several times over.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return keep_good(docs, table(spark, sf_dir, "labels"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    return without_passages(docs, table(spark, sf_dir, "benchmark"))


def at_target_shares(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats documents of languages that are below their share; none is dropped."""
    labelled = labelled_languages(docs, table(spark, sf_dir, "labels"))
    return mixed(docs, mixing_rates(docs, labelled, LANGUAGE_SHARES), keep_all=True)


def in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffles the documents into 40 shards."""
    return shuffle_into_shards(docs, 40)


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", free_of_benchmarks),
    ("mixing to target shares", at_target_shares),
    ("sharding", in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``; returns the shards."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
