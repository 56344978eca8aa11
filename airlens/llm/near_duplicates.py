"""Near-duplicate documents by MinHash and a multi-index Hamming join.

A document's set holds its distinct shingles of five words.  Its signature has
60 symbols of 16 bits, each the least value of one hash function over the set;
two documents agree in a symbol with a probability equal to their similarity.
Signatures are cut into 12 chunks of five symbols.  For each chunk the index
holds the five ways to leave one symbol out, so two signatures that differ in
at most 23 symbols share an index key for certain: some chunk then has one
difference at most.  At a similarity of 0.75, six pairs in a million share
none.  Pairs that share a key are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .linking import connected_components, link_groups
from .tables import saved, sent_whole
from .words import blocks, mix, row_shingles, word_hashes

CHUNKS, CHUNK = 12, 5
SYMBOLS = CHUNKS * CHUNK

_FACTORS = (mix(np.arange(1, SYMBOLS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | 1
_KEPT = np.array([[c * CHUNK + s for s in range(CHUNK) if s != out]
                  for c in range(CHUNKS) for out in range(CHUNK)])
_STEP = 1 << 13

_SIGNATURES = "doc_id LONG, n_shingles LONG, set_a LONG, set_b LONG, keys ARRAY<LONG>"


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def _signature(shingles: np.ndarray) -> np.ndarray:
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(SYMBOLS, 0xFFFFFFFF, np.uint32)
    for a in range(0, len(short), _STEP):
        np.minimum(least, (_FACTORS[:, None] * short[None, a:a + _STEP]).min(axis=1), out=least)
    return mix(least.astype(np.uint64)) & np.uint64(0xFFFF)


def _index_keys(signatures: np.ndarray) -> np.ndarray:
    """Hash of each chunk's symbols but one, with the place of the omission."""
    kept = signatures[:, _KEPT]
    packed = kept[..., 0]
    for k in range(1, CHUNK - 1):
        packed = packed << np.uint64(16) | kept[..., k]
    return mix(packed + mix(np.arange(1, len(_KEPT) + 1, dtype=np.uint64)))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in blocks(batch.column("text")):
            rows = [_distinct(r) for r in row_shingles(*word_hashes(data, offsets))]
            sums = np.array([(r.sum(dtype=np.uint64), mix(r).sum(dtype=np.uint64)) for r in rows]).view(np.int64)
            keys = _index_keys(np.array([_signature(r) for r in rows])).view(np.int64)
            ends = np.arange(len(rows) + 1, dtype=np.int32) * keys.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, end - first), pa.array(map(len, rows), pa.int64()),
                 pa.array(sums[:, 0].copy()), pa.array(sums[:, 1].copy()), pa.ListArray.from_arrays(ends, keys.ravel())],
                names=["doc_id", "n_shingles", "set_a", "set_b", "keys"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for first, end, data, offsets in blocks(batch.column("text")):
            rows = [_distinct(r).view(np.int64) for r in row_shingles(*word_hashes(data, offsets))]
            ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, end - first),
                 pa.ListArray.from_arrays(ends, np.concatenate(rows))], names=["doc_id", "shingles"])
            done = end


def _overlaps(percent: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Links between two blocks of shingle sets, found through an index of the second block."""
    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [np.empty((2, 0), np.int64)]
        if left.num_rows and right.num_rows:
            sets = right["value"].combine_chunks()
            sizes = sets.value_lengths().to_numpy()
            flat = sets.flatten().to_numpy()
            order = np.argsort(flat, kind="stable")
            flat, holder = flat[order], np.repeat(np.arange(len(sizes)), sizes)[order]
            nodes, groups = right["node"].to_numpy(), right["own"].to_numpy()
            for node, own, row in zip(left["node"].to_pylist(), left["own"].to_pylist(), left["value"]):
                row = row.values.to_numpy()
                first, last = np.searchsorted(flat, row), np.searchsorted(flat, row, "right")
                hits = last - first
                at = np.arange(hits.sum()) + np.repeat(first - np.cumsum(hits) + hits, hits)
                both = np.bincount(holder[at], minlength=len(sizes))
                linked = np.flatnonzero((100 * both >= percent * (len(row) + sizes - both)) & (groups != own))
                linked = linked[np.unique(groups[linked], return_index=True)[1]]
                found.append(np.stack([np.full(len(linked), node), nodes[linked]]))
        a, b = np.concatenate(found, axis=1)
        return pa.table({"a": a, "b": b})
    return compare


def near_duplicate_groups(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Groups of documents whose sets overlap by at least ``percent`` of their union.

    ``docs`` needs ``doc_id`` (BIGINT) and ``text``.  Returns one row per
    ``doc_id``: ``n_shingles`` (size of its set), ``component_id`` (smallest
    ``doc_id`` reachable over links, itself included) and ``kept`` (whether that
    is itself).

    A text of one to four words has one shingle, of all its words.  Null, empty
    and blank texts have none and are linked with nothing.  Rows that repeat a
    ``doc_id`` are one document with the links of each of its texts and the
    largest of their set sizes.  Rows without ``doc_id`` are left out, as
    nothing can refer to them.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    signed = saved(texts.mapInArrow(_sign, _SIGNATURES), "signatures")
    # Equal sets need no comparison: one document stands for all of them.
    full = signed.where("n_shingles > 0")
    equal = ["set_a", "set_b", "n_shingles"]
    heads = full.groupBy(*equal).agg(F.min("doc_id").alias("head"), F.max("doc_id").alias("tail"))
    copies = saved(full.select("doc_id", *equal).join(heads.where("head < tail"), equal)
                   .where("doc_id <> head").selectExpr("head AS a", "doc_id AS b", "set_a").distinct(),
                   "copies")
    single = full.join(copies.selectExpr("b AS doc_id", "set_a"), ["doc_id", "set_a"], "left_anti")
    index = single.select(F.explode("keys").alias("bucket"), F.col("doc_id").alias("node"))
    sizes = single.groupBy("doc_id").agg(F.max("n_shingles").alias("n"))

    def with_sets(nodes: DataFrame, key: str) -> DataFrame:
        wanted = saved(nodes.select(F.col(key).alias("doc_id")).distinct(), "wanted")
        sets = (texts.join(sent_whole(wanted, 8), "doc_id", "left_semi")
                .mapInArrow(_sets, "doc_id LONG, shingles ARRAY<LONG>"))
        return nodes.join(sets.toDF(key, "value"), key)

    def confirm(pairs: DataFrame) -> DataFrame:
        a, b = sizes.toDF("a", "n_a"), sizes.toDF("b", "n_b")
        pairs = saved(pairs.join(a, "a").join(b, "b")
                      .where(f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)").select("a", "b"), "pairs")
        sets = saved(with_sets(pairs.selectExpr("a AS node").union(pairs.select("b")).distinct(), "node"), "sets")
        return (pairs.join(sets.toDF("a", "s_a"), "a").join(sets.toDF("b", "s_b"), "b")
                .withColumn("both", F.size(F.array_intersect("s_a", "s_b")).cast("long"))
                .where(f"100 * both >= {percent} * (size(s_a) + size(s_b) - both)")
                .select("a", "b"))

    groups = link_groups(index, confirm, _overlaps(percent), lambda nodes: with_sets(nodes, "node"))
    # Only a repeated doc_id can be a copy of two documents, or a copy and linked itself.
    joints = (copies.groupBy("b").count().where("count > 1").select("b")
              .union(copies.select("b").join(groups.selectExpr("node AS b"), "b", "left_semi")))
    if joints.isEmpty():
        found = groups.union(copies.join(groups.selectExpr("node AS a", "component"), "a", "left")
                             .selectExpr("b AS node", "coalesce(component, a) AS component"))
    else:
        found = connected_components(
            groups.selectExpr("node AS a", "component AS b").union(copies.select("a", "b")))
    return (signed.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
            .join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.expr("component_id = doc_id")))


def without_near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``docs`` with the smallest ``doc_id`` of each near-duplicate group.

    All columns stay.  Rows without ``doc_id`` stay too.  Of rows that repeat a
    kept ``doc_id`` one stays.
    """
    gone = saved(near_duplicate_groups(docs, percent).where("NOT kept").select("doc_id"), "near-duplicates")
    left = docs.join(sent_whole(gone, 8), "doc_id", "left_anti").select(*docs.columns)
    repeated = docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id")
    repeated = saved(repeated, "repeated")
    if repeated.isEmpty():
        return left
    once = left.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"])
    return left.join(repeated, "doc_id", "left_anti").select(*docs.columns).union(once)
