"""A uniform shuffle of a table into shards of exact size.

How many rows go from each input file to each shard is drawn first, as a matrix
with the law that a uniform shuffle of all rows would give it (multivariate
hypergeometric).  Each file's rows are then permuted and dealt out by that
matrix, moved once, and permuted again within their shard.

Both permutations are "swap or not" ciphers: each round pairs a position with
its mirror at a random point and swaps the two on a random bit.  They work on one
row at a time, so rows are moved only to their final place, and a repeated task
gives the same rows.
"""

from __future__ import annotations

from math import exp, lgamma

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import saved, unused

_ROUNDS = 40
_BROADCAST_BYTES = 64 << 20


def _permuted(position: Column, size: Column, *key: Column) -> Column:
    """``position`` (from 0) under a random permutation of ``size`` positions."""
    def swap(x: Column, r: Column) -> Column:
        mirror = F.pmod(F.xxhash64(r, size, *key) - x, size)
        bit = F.pmod(F.xxhash64(r, F.greatest(x, mirror), *key), F.lit(2)) == 0
        return F.when(bit, mirror).otherwise(x)

    rounds = F.array(*[F.lit(r) for r in range(_ROUNDS)])
    return F.aggregate(rounds, position.cast("long"), swap)


def _hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` rows out of ``good + bad`` are good ones."""
    if good + bad < 10**9:
        return int(rng.hypergeometric(good, bad, drawn)) if drawn else 0
    # NumPy's sampler ends there.  Add up probabilities outwards from the most likely count.
    low, high = max(0, drawn - bad), min(good, drawn)
    middle = min(max((drawn + 1) * (good + 1) // (good + bad + 2), low), high)

    def log_choose(n: int, k: int) -> float:
        return lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1)

    p = exp(log_choose(good, middle) + log_choose(bad, drawn - middle) - log_choose(good + bad, drawn))
    left = rng.random() - p
    down = up = middle
    p_down = p_up = p
    while left > 0 and (p_down > 0 or p_up > 0):
        if up < high:
            p_up *= (good - up) * (drawn - up) / ((up + 1) * (bad - drawn + up + 1))
            up += 1
            left -= p_up
            if left <= 0:
                return up
        else:
            p_up = 0.0
        if down > low:
            p_down *= down * (bad - drawn + down) / ((good - down + 1) * (drawn - down + 1))
            down -= 1
            left -= p_down
            if left <= 0:
                return down
        else:
            p_down = 0.0
    return middle


def exchange_matrix(rows: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows that each file sends to each shard; shard sizes differ by one at most."""
    rng = np.random.default_rng(seed)
    total = sum(rows)
    free = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = []
    for n in rows:
        room, sent = sum(free), []
        for s in range(shards):
            room -= free[s]
            k = _hypergeometric(rng, free[s], room, n)
            sent.append(k)
            n -= k
        free = [f - k for f, k in zip(free, sent)]
        matrix.append(sent)
    return matrix


def _numbered(docs: DataFrame, file: str, position: str) -> tuple[DataFrame, list]:
    """``docs`` with file and position of each row, and the files' row counts and bytes.

    Positions come from the Parquet reader.  If ``docs`` is not a plain read of
    whole Parquet files, it is written out first.
    """
    for frame in (docs, None):
        frame = saved(docs, "rows") if frame is None else frame
        try:
            placed = frame.withColumns({file: F.col("_metadata.file_path"), position: F.col("_metadata.row_index")})
            sized = placed.select(F.col(file).alias("file"), F.col(position).alias("position"),
                                  F.col("_metadata.file_size").alias("size"))
        except AnalysisException:
            continue
        files = sized.groupBy("file").agg(F.count("*").alias("n"), F.max("position").alias("last"),
                                          F.max("size").alias("size")).collect()
        if all(f["last"] == f["n"] - 1 for f in files):
            break
    return placed, sorted(files, key=lambda f: f["file"])


def shuffle_into_shards(docs: DataFrame, shards: int = 40, seed: int = 17, task_bytes: int = 32 << 20) -> DataFrame:
    """``docs`` in random order over ``shards`` shards whose row counts differ by one at most.

    Adds ``shard`` (from 0) and ``slot`` (place in the shard, from 0 without
    gaps), in place of columns of those names.  Every row stays, whatever it
    holds; repeated rows are rows like others, and other columns may have any
    names.  Every task writes one shard or an equal part of one, in order of slots.
    Parts hold about ``task_bytes`` of the input files.

    The matrix has one row per input file and is drawn on the Spark driver, which
    lists those files anyway.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")
    file, position, rows, ends_, before_, place_ = unused(
        docs, "_file", "_position", "_rows", "_ends", "_before", "_place")
    placed, files = _numbered(docs, file, position)
    matrix = np.array(exchange_matrix([f["n"] for f in files], shards, seed), np.int64).reshape(-1, shards)
    ends, before = matrix.cumsum(axis=1), matrix.cumsum(axis=0) - matrix
    plan = spark.createDataFrame(
        [(f["file"], f["n"], e, b) for f, e, b in zip(files, ends.tolist(), before.tolist())],
        f"{file} STRING, {rows} LONG, {ends_} ARRAY<LONG>, {before_} ARRAY<LONG>")
    if matrix.nbytes * 2 <= _BROADCAST_BYTES:
        plan = F.broadcast(plan)
    sizes = F.array(*[F.lit(int(n)) for n in matrix.sum(axis=0)])
    size = F.get(sizes, F.col("shard")).cast("long")

    place = _permuted(F.col(position), F.col(rows), F.lit(seed), F.col(file))
    dealt = (placed.join(plan, file).withColumn(place_, place)
             .withColumn("shard", F.size(F.filter(ends_, lambda e: e <= F.col(place_)))))
    start = F.when(F.col("shard") > 0, F.get(ends_, F.col("shard") - 1)).otherwise(0)
    order = F.col(place_) - start + F.get(before_, F.col("shard"))
    dealt = dealt.withColumn("slot", _permuted(order, size, F.lit(seed + 1), F.col("shard")))
    parts = sum(f["size"] for f in files) // (shards * task_bytes) + 1
    task = (F.col("shard") * parts + F.floor(F.col("slot") * parts / size)).cast("int")
    return (dealt.select(*docs.columns, "shard", "slot")
            .repartitionById(shards * parts, task).sortWithinPartitions("shard", "slot"))
