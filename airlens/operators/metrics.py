"""ROC curves and areas under them, exact per group and over everything.

Scores are first counted per distinct value (map-side combined); the
ordered window then runs over distinct scores of one group, not over rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W


def _score_counts(scores: DataFrame, group_cols, score: str, label: str) -> DataFrame:
    return scores.groupBy(*group_cols, F.col(score).alias("_s")).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("bigint").alias("_pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("bigint").alias("_neg"),
    )


def _cumulative(counts: DataFrame, group_cols) -> DataFrame:
    down = W.partitionBy(*group_cols).orderBy(F.col("_s").desc()).rowsBetween(
        W.unboundedPreceding, 0
    )
    whole = W.partitionBy(*group_cols)
    return counts.withColumns({
        "_cpos": F.sum("_pos").over(down),
        "_cneg": F.sum("_neg").over(down),
        "_P": F.sum("_pos").over(whole),
        "_N": F.sum("_neg").over(whole),
    })


def roc_curve(scores: DataFrame, group_cols=("city",), score: str = "prob",
              label: str = "is_pollution") -> DataFrame:
    """One point per distinct score (ties share a point) plus the (+Infinity, 0, 0) start."""
    groups = list(group_cols)
    cum = _cumulative(_score_counts(scores, groups, score, label), groups)
    point = F.struct(
        F.col("_s").cast("double").alias("threshold"),
        F.try_divide(F.col("_cneg").cast("double"), F.col("_N")).alias("fpr"),
        F.try_divide(F.col("_cpos").cast("double"), F.col("_P")).alias("tpr"),
    )
    start = F.struct(F.lit(float("inf")).alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    is_highest = (F.col("_cpos") == F.col("_pos")) & (F.col("_cneg") == F.col("_neg"))
    points = F.when(is_highest, F.array(start, point)).otherwise(F.array(point))
    return cum.select(*groups, F.explode(points).alias("p")).select(*groups, "p.*")


def roc_auc(scores: DataFrame, group_cols=("city",), score: str = "prob",
            label: str = "is_pollution") -> DataFrame:
    """Trapezoid area under the ROC curve, equal to P(score+ > score-) with ties counting half."""
    groups = list(group_cols)
    cum = _cumulative(_score_counts(scores, groups, score, label), groups)
    # Positives strictly above this score, plus half the tied positives.
    above = F.col("_cpos") - F.col("_pos")
    area = F.col("_neg") * (above + F.col("_pos") * F.lit(0.5))
    agg = cum.groupBy(*groups).agg(
        F.sum(area).alias("_area"), F.max("_P").alias("n_pos"), F.max("_N").alias("n_neg")
    )
    return agg.select(
        *groups,
        F.try_divide(F.col("_area"), F.col("n_pos").cast("double") * F.col("n_neg")).alias("auc"),
        F.col("n_pos").cast("bigint").alias("n_pos"),
        F.col("n_neg").cast("bigint").alias("n_neg"),
    )


def _summed_ranges(scores: DataFrame, path: str, score: str, label: str) -> tuple[DataFrame, int, int]:
    """Distinct scores with the positives and negatives at or above them, and both totals.

    Distinct scores are counted and dealt out in ranges, which are written to ``path``;
    each range is summed up on its own, from what all higher ranges hold, so one order over
    all rows needs no single task.
    """
    spark = scores.sparkSession
    is_pos = F.col(label) == 1
    counts = scores.groupBy(score).agg(F.count_if(is_pos).alias("pos"), F.count_if(~is_pos).alias("neg"))
    counts.repartitionByRange(F.desc(score)).withColumn("part", F.spark_partition_id()).write.parquet(path)
    ranges = spark.read.parquet(path)
    before, pos, neg = [], 0, 0
    for r in ranges.groupBy("part").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg")).orderBy("part").collect():
        before.append((r["part"], pos, neg))
        pos, neg = pos + r["pos"], neg + r["neg"]
    ranges = ranges.join(spark.createDataFrame(before, "part INT, pos_before LONG, neg_before LONG"), "part")
    down = W.partitionBy("part").orderBy(F.desc(score))
    return ranges.select(score, "pos", "neg", *[(F.sum(c).over(down) + F.col(f"{c}_before")).alias(f"{c}_above")
                                                for c in ("pos", "neg")]), pos, neg


def pooled_roc_auc(scores: DataFrame, path: str, score: str = "prob", label: str = "is_pollution") -> DataFrame:
    """Exact area under the one ROC curve of all rows; NULL unless both labels occur.

    Ordered ranges of distinct scores are written to ``path``.
    """
    ranges, pos, neg = _summed_ranges(scores, path, score, label)
    area = F.sum(F.col("neg") * (F.col("pos_above") - F.col("pos") * 0.5))
    return ranges.agg(F.try_divide(area, F.lit(float(pos) * neg)).alias("auc"),
                      F.lit(pos).cast("bigint").alias("n_pos"), F.lit(neg).cast("bigint").alias("n_neg"))


def warning_rates(scores: DataFrame, path: str, score: str = "prob", label: str = "is_pollution") -> DataFrame:
    """``scores`` with what warning on every row that scores at least as high would give.

    Adds ``warned`` (share of all rows), ``tpr``, ``fpr`` (shares of the rows of either label;
    NULL if there are none) and ``precision``.  Ordered ranges of distinct scores are
    written to ``path``.
    """
    ranges, pos, neg = _summed_ranges(scores, path, score, label)
    caught, false = F.col("pos_above"), F.col("neg_above")
    curve = ranges.select(
        score, ((caught + false) / F.lit(pos + neg)).alias("warned"), F.try_divide(caught, F.lit(pos)).alias("tpr"),
        F.try_divide(false, F.lit(neg)).alias("fpr"), (caught / (caught + false)).alias("precision"))
    return scores.join(curve, score)
