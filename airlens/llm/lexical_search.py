"""Documents ranked for each of many queries by the words they share.

One pass over the texts writes an index: per document its length and how often it
holds each word of the queries.  Then every task ranks its share of the index for all
queries, and the best of all tasks are merged.

Within a task documents come in blocks.  For a query the postings of rare words in
the block are added up first, a term at a time.  Their sums then stand beside the long
posting lists as one more list with a known largest value.  Documents are scored over
these lists, largest value first: lists that together cannot reach the query's k-th best
score so far bring up no documents, and a document is left as soon as what remains can't
lift it there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import saved
from .words import blocks, word_hashes

#: Each byte in a word's spelling, or a space where it belongs to no word.
_SPELLED = np.array([b if 48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b > 127 else 32
                     for b in range(256)], np.uint8)
_BLOCK = 4096
_RARE = _BLOCK // 16
_INDEX = "doc_id LONG, n LONG, terms ARRAY<INT>, counts ARRAY<INT>"
_RANKED = "item_id LONG, doc_id LONG, score LONG"


def _words(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Row ranges of ``texts`` with the hashes of their words and each row's range among them."""
    for first, end, data, offsets in blocks(texts):
        yield first, end, *word_hashes(_SPELLED[data], offsets)


def _indexed(known: np.ndarray) -> Callable:
    """Counts, per document, the words that are in ``known`` (sorted hashes)."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maybe = np.zeros(1 << 20, bool)
        maybe[known >> np.uint64(44)] = True
        for batch in batches:
            for first, end, hashes, ranges in _words(batch.column("text")):
                at = np.flatnonzero(maybe[hashes >> np.uint64(44)])
                term = np.minimum(np.searchsorted(known, hashes[at]), len(known) - 1)
                held = known[term] == hashes[at]
                row = np.searchsorted(ranges, at[held], "right") - 1
                keys, counts = np.unique(row * len(known) + term[held], return_counts=True)
                ends = np.searchsorted(keys, np.arange(end - first + 1) * len(known)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, end - first), pa.array(np.diff(ranges), pa.int64()),
                     pa.ListArray.from_arrays(ends, (keys % len(known)).astype(np.int32)),
                     pa.ListArray.from_arrays(ends, counts.astype(np.int32))],
                    names=["doc_id", "n", "terms", "counts"])
    return index


class _Block:
    """Postings of a block of documents by term, with what each adds to a score."""

    def __init__(self, rows: np.ndarray, terms: np.ndarray, adds: np.ndarray, n_terms: int, size: int) -> None:
        order = np.argsort(terms, kind="stable")
        self.size, self.rows, self.adds = size, rows[order], adds[order]
        self.starts = np.searchsorted(terms[order], np.arange(n_terms + 1))
        self.lengths = np.diff(self.starts)
        self.top = np.zeros(n_terms, np.int64)
        used = np.flatnonzero(self.lengths)
        if len(used):
            self.top[used] = np.maximum.reduceat(self.adds, self.starts[used])
        # A long list is laid out by document, so that any document is found at once.
        self.long = {}
        for t in np.flatnonzero(self.lengths > _RARE).tolist():
            self.long[t] = np.zeros(size, np.int64)
            self.long[t][self.postings(t)[0]] = self.postings(t)[1]

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.starts[term], self.starts[term + 1])
        return self.rows[part], self.adds[part]

    def best(self, terms: np.ndarray, times: np.ndarray, least: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that score ``least`` or more, and their scores; ``least`` rises once k are known."""
        lists, rare = [], np.zeros(self.size, np.int64)
        for term, n in zip(terms.tolist(), times.tolist()):
            if term in self.long:
                lists.append((n * int(self.top[term]), n, self.long[term]))
            elif self.lengths[term]:
                rows, adds = self.postings(term)
                rare[rows] += n * adds
        if top := int(rare.max(initial=0)):
            lists.append((top, 1, rare))
        lists.sort(key=lambda x: -x[0])
        # What the lists from each on can add at most.
        rest = np.cumsum([x[0] for x in lists[::-1]])[::-1].tolist() + [0]
        wanted = np.zeros(self.size, bool)
        for (_, _, adds), most in zip(lists, rest):
            if most < least:
                break
            wanted |= adds > 0
        rows, scores = np.flatnonzero(wanted), None
        scores = np.zeros(len(rows), np.int64)
        for i, (_, n, adds) in enumerate(lists):
            scores += n * adds[rows]
            if len(rows) > k:
                least = max(least, int(np.partition(scores, -k)[-k]))
            reach = scores + rest[i + 1] >= least
            rows, scores = rows[reach], scores[reach]
        return rows, scores


def _ranked(items: list[tuple[int, np.ndarray, np.ndarray]], weights: np.ndarray, n_docs: int, n_words: int,
            k: int) -> Callable:
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.empty(0, np.int64)
        best = [(none, none)] * len(items)
        for whole in batches:
            for first in range(0, whole.num_rows, _BLOCK):
                batch = whole.slice(first, _BLOCK)
                held = batch.column("terms")
                ids, n = (batch.column(c).to_numpy() for c in ("doc_id", "n"))
                rows = np.repeat(np.arange(len(ids)), held.value_lengths().to_numpy())
                terms = held.flatten().to_numpy()
                tf = batch.column("counts").flatten().to_numpy().astype(np.int64)
                m = 100 - 75 + 75 * n * n_docs // n_words
                adds = weights[terms] * (1_000_000_000 * tf // (1000 * tf + 8 * m[rows]))
                block = _Block(rows, terms, adds, len(weights), len(ids))
                for i, (_, wanted, times) in enumerate(items):
                    docs, scores = best[i]
                    found, new = block.best(wanted, times, int(scores[-1]) if len(scores) == k else 1, k)
                    if len(found):
                        docs, scores = np.append(docs, ids[found]), np.append(scores, new)
                        order = np.lexsort((docs, -scores))[:k]
                        best[i] = docs[order], scores[order]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat([i for i, _, _ in items], [len(d) for d, _ in best]), pa.int64()),
             pa.array(np.concatenate([d for d, _ in best])), pa.array(np.concatenate([s for _, s in best]))],
            names=["item_id", "doc_id", "score"])
    return rank


def _searched(docs: DataFrame, held: dict[int, list[str]], k: int) -> DataFrame | None:
    """The best documents of each task for the queries ``held`` (texts by item)."""
    hashes = {}
    for item, texts in held.items():
        found = [h for _, _, h, _ in _words(pa.array(texts, pa.string()))]
        hashes[item] = np.concatenate(found) if found else np.empty(0, np.uint64)
    known = np.unique(np.concatenate(list(hashes.values())))
    if not len(known):
        return None
    index = saved(docs.mapInArrow(_indexed(known), _INDEX).where("n > 0"), "word-index")
    size = index.agg(F.count("*").alias("docs"), F.sum("n").alias("words")).first()
    if not size["docs"]:
        return None
    weights = np.zeros(len(known), np.int64)
    for row in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[row["term"]] = floor(1000 * log((2 * size["docs"] + 2) / (2 * row["count"] + 1)))
    items = [(item, *np.unique(np.searchsorted(known, h), return_counts=True)) for item, h in hashes.items()]
    return index.where("doc_id IS NOT NULL").mapInArrow(
        _ranked(items, weights, size["docs"], size["words"], k), _RANKED)


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10, part_bytes: int = 4 << 20) -> DataFrame:
    """The ``k`` documents of ``docs`` that score highest for each query.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` ``item_id`` and ``text``; other
    columns are ignored.  Words are runs of letters, digits and characters beyond ASCII,
    A-Z as a-z.  A document scores, for each word of the query (repeats count), the word's
    weight times a share that grows with its count in the document and falls with the
    document's length (BM25 with k1 = 0.8 and b = 0.75, in whole numbers).  A weight is
    1000 ln((2N + 2) / (2 df + 1)), rounded down, over the N documents with any word.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` (above 0); equal
    scores go by smaller ``doc_id``.  Null and empty texts match nothing.  Rows that repeat
    a ``doc_id`` are documents of their own.  Rows without ``doc_id`` count in the weights
    but are not returned.  An ``item_id`` with several texts is one query of all of them,
    equal texts once; queries without ``item_id`` are left out.

    Tasks hold the queries in parts of about ``part_bytes`` of text; more queries take one
    pass over the documents for each part.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    asked = queries.select(F.col("item_id").cast("long").alias("item_id"), "text").where(
        "item_id IS NOT NULL AND text IS NOT NULL").distinct()
    parts = (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // part_bytes + 1
    found = docs.sparkSession.createDataFrame([], _RANKED)
    for part in range(parts):
        held: dict[int, list[str]] = {}
        for row in asked.where(F.expr(f"pmod(xxhash64(item_id), {parts}) = {part}")).collect():
            held.setdefault(row["item_id"], []).append(row["text"])
        best = _searched(texts, held, k) if held else None
        found = found if best is None else found.union(best)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")
