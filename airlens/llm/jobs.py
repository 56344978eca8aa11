"""The corpus operators applied to a folder of input tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .contamination import benchmark_passages
from .fuzzy_lines import without_repeated_lines
from .html_text import visible_text
from .lexical_search import rank_documents
from .license_scan import common_notices, find_licences
from .mixing import mixing_rates
from .near_duplicates import near_duplicate_groups
from .neighbours import nearest_vectors
from .sharding import shuffle_into_shards
from .site_quality import rate_quality
from .tables import table
from .token_counts import count_tokens

#: Shares of the corpus, in words, that each language should have.
LANGUAGE_SHARES = {"de": 0.17, "en": 0.5, "es": 0.16, "fr": 0.17}


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of every web page."""
    return table(spark, folder, "pages").select("page_id", "url", visible_text("html").alias("text"))


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, and whether it is the one to keep."""
    return near_duplicate_groups(table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the place of each passage."""
    return benchmark_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def labelled_languages(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that were looked at by people, with their language as domain."""
    return docs.join(labels.select("doc_id").distinct(), "doc_id", "left_semi").select(
        "doc_id", F.col("lang").alias("domain"))


def language_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use each document so that languages reach their shares."""
    docs = table(spark, folder, "documents")
    return mixing_rates(docs, labelled_languages(docs, table(spark, folder, "labels")), LANGUAGE_SHARES)


def distinct_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that repeat earlier ones."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return without_repeated_lines(docs)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in a uniform shuffle into 40 shards, with a checksum of its text."""
    return shuffle_into_shards(table(spark, folder, "documents").select("doc_id", "text"), 40).select(
        "doc_id", F.expr("CAST(coalesce(octet_length(text), 0) + 16 AS LONG)").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under the vocabulary word_bpe_49k.json in TOKENIZER_DIR."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(table(spark, folder, "documents"), file)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is good, and whether to keep it."""
    docs = table(spark, folder, "documents").select("doc_id", "source", "lang", "text")
    rated = rate_quality(docs, table(spark, folder, "labels"))
    return rated.drop("text").withColumn("kept", F.col("p_good") >= 0.5)


def licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names: places and labels of the common notices, and all labels."""
    found = find_licences(table(spark, folder, "documents"))
    found = found.withColumn("common", common_notices(F.col("notices")))
    starts = F.transform("common", lambda n: n["word"])
    labels = F.array_sort(F.array_distinct(F.transform("common", lambda n: n["label"])))
    return found.select(
        "doc_id", "n_words", F.size("common").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), F.array_join(labels, ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), F.col("freedom").alias("score"),
        F.transform("expressions", lambda e: e["expression"]).alias("expressions"))


def benchmark_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents whose words come closest to those of each benchmark item."""
    return rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
