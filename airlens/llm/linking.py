"""Groups of linked nodes, found without listing all pairs of a group."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import saved

#: Edges that a task joins into groups at a time.
EDGES_AT_ONCE = 1 << 20


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of an edge table.

    ``edges`` has BIGINT columns ``a`` and ``b``.  Returns ``node`` and
    ``component``, one row per node.  Each pass links every node's larger
    neighbours, then its smaller ones, to the smallest node it knows; after a
    few passes each group is a star around its smallest node.  A pass moves one
    row per edge, and a node with very many edges is only ever aggregated.
    """
    ordered = edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current = saved(ordered.distinct(), "edges")
    state = None
    while True:
        both = current.union(current.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).selectExpr("a", "least(a, m) AS m")
        large = both.join(least, "a").where("b > a").selectExpr("b AS a", "m AS b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").selectExpr("b AS a", "m AS b")
        current = saved(least.selectExpr("a", "m AS b").union(small).distinct(), "edges")
        now = current.selectExpr("count(*)", "sum(CAST(xxhash64(a, b) AS DECIMAL(20, 0)))").first()
        if now == state:
            break
        state = now
    return current.selectExpr("a AS node", "b AS component").union(
        current.selectExpr("b AS node", "b AS component").distinct())


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each node of some edges with the smallest one that it reaches over them."""
    def star(edges: list[pa.RecordBatch]) -> pa.RecordBatch:
        ends = np.concatenate([x.column(c).to_numpy() for c in (0, 1) for x in edges])
        nodes, at = np.unique(ends, return_inverse=True)
        a, b = at.reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
            while (root[root] != root).any():
                root = root[root]
        return pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[root])], names=["node", "root"])

    edges: list[pa.RecordBatch] = []
    for batch in batches:
        edges.append(batch)
        if sum(x.num_rows for x in edges) >= EDGES_AT_ONCE:
            yield star(edges)
            edges = []
    if edges:
        yield star(edges)


def hashed_components(edges: DataFrame) -> DataFrame:
    """As ``connected_components``, in fewer passes, for nodes that are hashes.

    Each task joins its own edges; only nodes that several tasks gave different
    roots leave edges, between those roots, for the next pass.  Long chains of nodes
    in ascending order would take many passes; hashes do not form them.
    """
    passes = []
    left = edges.select("a", "b").where("a <> b")
    while True:
        met = saved(left.mapInArrow(_stars, "node LONG, root LONG").groupBy("node").agg(
            F.min("root").alias("component"), F.collect_set("root").alias("roots")), "edges")
        passes.append(met.select("node", "component"))
        left = met.where("size(roots) > 1").selectExpr("explode(roots) AS a", "component AS b").where("a <> b")
        if left.isEmpty():
            break
    found = passes.pop()
    while passes:
        found = passes.pop().join(found.toDF("component", "least"), "component", "left").select(
            "node", F.coalesce("least", "component").alias("component"))
    return found


def pairs_to_try(index: DataFrame) -> DataFrame:
    """Each node of ``index`` (``bucket``, ``node``) with the smallest node of each of its buckets."""
    shared = (index.groupBy("bucket").agg(F.min("node").alias("head"), F.max("node").alias("tail"))
              .where("head < tail").select("bucket", "head"))
    return saved(index.join(shared, "bucket").where("node <> head")
                 .selectExpr("head AS a", "node AS b").distinct(), "tried")


def link_groups(index: DataFrame, confirm: Callable[[DataFrame], DataFrame],
                compare: Callable[[pa.Table, pa.Table], pa.Table],
                details: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Connected groups of nodes whose links are among those that share a bucket.

    ``index`` has BIGINT columns ``bucket`` and ``node``.  ``confirm`` takes
    pairs ``a``, ``b`` and returns those that are links.  Returns ``node`` and
    ``component`` for linked nodes.

    First every node is tried with the smallest node of each of its buckets,
    which joins most near copies with few pairs.  Nodes that this leaves outside
    the largest group of their cluster (all that hang together by buckets) are
    then compared with all others there; a large cluster is cut into blocks of 1024
    nodes, of which each pair meets in a task.  ``details`` adds a column
    ``value`` to a table of nodes; ``compare`` gets the values
    and groups of two blocks and returns the links, one for each node and group
    at most.  So no link between groups is missed, and no list of all pairs is
    ever made.
    """
    tried = pairs_to_try(index)
    groups = saved(connected_components(confirm(tried)), "groups")
    clusters = connected_components(tried).withColumnRenamed("component", "cluster")
    named = saved(clusters.join(groups, "node", "left")
                  .withColumn("own", F.coalesce("component", "node")).drop("component"), "clusters")
    sizes = named.groupBy("cluster", "own").count().groupBy("cluster").agg(
        F.sum("count").alias("n"), F.max(F.struct("count", "own")).alias("top"))
    # In a cluster of two, the only pair has been tried.
    open_ = saved(sizes.where("n > 2 AND n > top.count")
                  .selectExpr("cluster", "top.own AS main", "CAST(ceil(n / 1024) AS INT) AS parts"), "open")
    if open_.isEmpty():
        return groups

    def within(cluster: pa.Table) -> pa.Table:
        return compare(cluster.filter(pc.not_equal(cluster["own"], cluster["main"])), cluster)

    small = open_.where("parts = 1")
    # A cluster of one block moves once, straight to where it is compared.
    nodes = details(named.join(small, "cluster")).select("cluster", "main", "node", "own", "value")
    more = [saved(nodes.groupBy("cluster").applyInArrow(within, "a LONG, b LONG"), "edges")]
    large = open_.where("parts > 1")
    if not large.isEmpty():
        nodes = saved(details(named.join(large, "cluster")), "compared")
        more.append(compared_in_blocks(nodes, compare))
    return connected_components(reduce(DataFrame.union, more, groups.selectExpr("node AS a", "component AS b")))


def in_blocks(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Two sides of ``nodes`` with ``q`` and ``r``, so that each pair of a cluster meets under one ``q`` and ``r``.

    ``nodes`` has ``cluster``, its number of blocks ``parts``, its largest group ``main``, and ``node``
    with its group ``own``.  The left side leaves out the largest group.
    """
    part, every = F.expr("CAST(pmod(xxhash64(node), parts) AS INT)"), F.expr("explode(sequence(0, parts - 1))")
    return (nodes.where("own <> main").withColumn("q", part).withColumn("r", every),
            nodes.withColumn("r", part).withColumn("q", every))


def compared_in_blocks(nodes: DataFrame, compare: Callable[[pa.Table, pa.Table], pa.Table]) -> DataFrame:
    """Links that ``compare`` finds in large clusters of ``nodes``, which also have a ``value``."""
    keys = ("cluster", "q", "r")
    left, right = (x.select(*keys, "node", "own", "value") for x in in_blocks(nodes))
    right = right.toDF(*right.columns)  # columns of its own, not those of the left side
    return saved(left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compare, "a LONG, b LONG"), "edges")
