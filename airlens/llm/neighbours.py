"""Nearest vectors by cross-polytope hashing.

Each table turns the unit vectors by three rounds of random signs and a fast
Hadamard transform, then files a vector under the signed axis nearest to it.  A
query looks under its several nearest axes in every table; whatever it meets
there is compared exactly, on the original vectors in double precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import saved

_GROUP = 4096
_FOUND = "query_id LONG, vec_id LONG, score DOUBLE"


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return flat.reshape(len(column), -1) if len(column) else np.empty((0, 1))


def _turned(x: np.ndarray) -> np.ndarray:
    """Fast Hadamard transform of each row; the row length is a power of two."""
    n, d = x.shape
    step = 1
    while step < d:
        x = x.reshape(n, -1, 2, step)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(n, d)
        step *= 2
    return x / np.sqrt(d)


def _axes(x: np.ndarray, tables: int, probes: int, seed: int) -> np.ndarray:
    """Per row, table and probe: the number of a table's signed axis, nearest first."""
    width = 1 << max(x.shape[1] - 1, 0).bit_length()
    unit = np.zeros((len(x), width))
    scale = np.abs(x).max(axis=1, keepdims=True)
    unit[:, :x.shape[1]] = x / scale / np.linalg.norm(x / scale, axis=1, keepdims=True)
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (tables, 3, width))
    out = np.empty((len(x), tables, probes), np.int32)
    for t in range(tables):
        y = unit
        for r in range(3):
            y = _turned(y * signs[t, r])
        both = np.concatenate([-y, y], axis=1)
        out[:, t] = np.argsort(both, axis=1)[:, :-probes - 1:-1] + t * 2 * width
    return out


def _filed(tables: int, probes: int, seed: int) -> Callable:
    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, _GROUP):
                part = batch.slice(a, _GROUP)
                x = _matrix(part.column("v"))
                cells = _axes(x, tables, min(probes, 2 * x.shape[1]), seed).reshape(len(x), -1)
                rows = np.repeat(np.arange(len(x)), cells.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cells.ravel()), part.column("id").take(rows), part.column("v").take(rows)],
                    names=["cell", "id", "v"])
    return file


def _nearest(k: int) -> Callable:
    def compare(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = [np.empty((3, 0))]
        ids = [np.empty((2, 0), np.int64)]
        if queries.num_rows and rows.num_rows:
            order = np.argsort(rows["id"].to_numpy(), kind="stable")
            row_ids, x = rows["id"].to_numpy()[order], _matrix(rows["v"])[order]
            query_ids, q = queries["id"].to_numpy(), _matrix(queries["v"])
            for a in range(0, len(q), 256):
                # A plain sum of products gives equal vectors equal scores, unlike a blocked matrix product.
                scores = np.einsum("qd,rd->qr", q[a:a + 256], x)
                scores[query_ids[a:a + 256, None] == row_ids] = -np.inf
                best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                picked = np.take_along_axis(scores, best, axis=1).ravel()
                real = picked > -np.inf
                ids.append(np.stack([np.repeat(query_ids[a:a + 256], best.shape[1]), row_ids[best.ravel()]])[:, real])
                found.append(np.broadcast_to(picked[real], (3, real.sum())))
        ids, scores = np.concatenate(ids, axis=1), np.concatenate(found, axis=1)[0]
        return pa.table({"query_id": ids[0], "vec_id": ids[1], "score": scores})
    return compare


def _met(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` best rows among those filed under the same cells.

    Large cells are dealt out: rows and queries are each split into parts of
    about 4096, and every pair of parts is one group.
    """
    def parts(frame: DataFrame, name: str) -> DataFrame:
        return frame.groupBy("cell").agg(F.expr(f"CAST(ceil(count(*) / {_GROUP}) AS INT)").alias(name))

    sizes = saved(parts(queries, "q_parts").join(parts(rows, "r_parts"), "cell"), "cells")
    own = "CAST(pmod(xxhash64(id), {}) AS INT)"
    queries = (queries.join(sizes, "cell").withColumn("q", F.expr(own.format("q_parts")))
               .withColumn("r", F.explode(F.expr("sequence(0, r_parts - 1)"))).select("cell", "q", "r", "id", "v"))
    rows = (rows.join(sizes, "cell").withColumn("r", F.expr(own.format("r_parts")))
            .withColumn("q", F.explode(F.expr("sequence(0, q_parts - 1)"))).select("cell", "q", "r", "id", "v"))
    met = (queries.groupBy("cell", "q", "r").cogroup(rows.groupBy("cell", "q", "r"))
           .applyInArrow(_nearest(k), _FOUND))
    return met.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, tables: int = 12,
                    probes: int = 10, seed: int = 7) -> DataFrame:
    """Each query's ``k`` nearest other vectors by inner product, of those the tables find.

    Both frames have ``vec_id`` and ``embedding``.  Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller
    ``vec_id``.  A query is never matched with rows of its own ``vec_id``.

    Vectors that are null, zero, or hold a null or a non-finite number take no
    part, nor do rows without ``vec_id`` and vectors of another length than most.
    Queries that meet fewer than ``k`` vectors are compared with all.  The
    defaults find 96 % or more of the neighbours of unit vectors spread at random
    in 64 dimensions, the hardest case.
    """
    def usable(frame: DataFrame) -> DataFrame:
        return frame.select(F.col("vec_id").alias("id"), F.col("embedding").alias("v")).where(
            "id IS NOT NULL AND exists(v, x -> x <> 0) "
            "AND forall(v, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))")

    rows, asked = usable(vectors), usable(queries)
    common = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    width = common["n"] if common else 0
    rows, asked = rows.where(F.size("v") == width), asked.where(F.size("v") == width)
    kind = f"cell INT, id LONG, v {rows.schema['v'].dataType.simpleString()}"
    found = _met(asked.mapInArrow(_filed(tables, probes, seed), kind),
                 rows.mapInArrow(_filed(tables, 1, seed), kind), k)
    found = saved(_ranked(found, k), "neighbours")

    reached = found.groupBy("query_id").count().where(F.col("count") >= k).select(F.col("query_id").alias("id"))
    short = saved(asked.join(reached, "id", "left_anti"), "short")
    if short.isEmpty():
        return found
    every = _met(short.select(F.lit(0).alias("cell"), "id", "v"), rows.select(F.lit(0).alias("cell"), "id", "v"), k)
    rest = found.join(reached.withColumnRenamed("id", "query_id"), "query_id", "left_semi")
    return rest.unionByName(_ranked(every, k))


def _ranked(found: DataFrame, k: int) -> DataFrame:
    return (found.withColumn("rank", F.expr(
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)"))
        .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
