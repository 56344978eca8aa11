"""Documents that hold passages of a benchmark.

A passage of L words is compared with windows of L words.  Each window gets a
64-bit SimHash of its shingles (five words, repeats weighted).  An index of the
passages cuts fingerprints into eight bytes and files a passage under every byte
value that differs from its own in at most two bits; so a lookup finds, for
certain, all passages whose fingerprints differ in up to 23 bits.  Candidates
are confirmed by the weighted Jaccard similarity of the shingles.  A window
without any shingle of the benchmark has similarity 0 and is not fingerprinted.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import saved, sent_whole
from .words import SHINGLE, blocks, row_shingles, word_hashes

RADIUS = 23

_BITS = np.arange(64, dtype=np.uint64)
_BYTES = np.arange(8) * 256
_ERRORS = np.array([m for m in range(256) if m.bit_count() <= RADIUS // 8])
_SPAN = 1 << 12
_HITS = "doc_id LONG, item_id LONG, first_word LONG, n_words LONG, similarity DOUBLE"


def _window_sums(values: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Column sums of ``values`` over the ``size`` rows from each start on."""
    total = np.zeros((len(values) + 1, values.shape[1]), np.int32)
    np.cumsum(values, axis=0, dtype=np.int32, out=total[1:])
    return total[starts + size] - total[starts]


def _fingerprints(shingles: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    votes = (shingles[:, None] >> _BITS & np.uint64(1)).astype(np.int8) * 2 - 1
    ones = _window_sums(votes, starts, size) > 0
    return (ones.astype(np.uint64) << _BITS).sum(axis=1, dtype=np.uint64)


class _Passages:
    """Benchmark passages, by length and fingerprint."""

    def __init__(self, items: list[tuple[int, str]], similarity: float) -> None:
        self.similarity = similarity
        self.ids = [i for i, _ in items]
        self.shingles: list[np.ndarray] = []
        self.words: list[int] = []
        for _, _, data, offsets in blocks(pa.array([t for _, t in items], pa.string())):
            hashes, ranges = word_hashes(data, offsets)
            self.shingles += row_shingles(hashes, ranges)
            self.words += np.diff(ranges).tolist()
        owners = defaultdict(set)
        self.by_length: dict[int, list[int]] = defaultdict(list)
        for item, row in enumerate(self.shingles):
            if len(row):
                self.by_length[len(row)].append(item)
                for s in row.tolist():
                    owners[s].add(len(row))
        self.known = np.array(sorted(owners), np.uint64)
        self.lengths = [sorted(owners[s]) for s in self.known.tolist()]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.known >> np.uint64(44)] = True
        self.index = {size: self._filed(members) for size, members in self.by_length.items()}

    def _filed(self, members: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        prints = np.concatenate([_fingerprints(self.shingles[i], np.zeros(1, int), len(self.shingles[i]))
                                 for i in members])
        keys = ((prints.view(np.uint8).reshape(-1, 8, 1) ^ _ERRORS) + _BYTES[:, None]).reshape(len(members), -1)
        order = np.argsort(keys.ravel(), kind="stable")
        starts = np.searchsorted(keys.ravel()[order], np.arange(8 * 256 + 1))
        return prints, starts, order // keys.shape[1]

    def seeds(self, shingles: np.ndarray) -> np.ndarray:
        """Positions of shingles that the benchmark holds."""
        at = np.flatnonzero(self.maybe[shingles >> np.uint64(44)])
        place = np.minimum(np.searchsorted(self.known, shingles[at]), len(self.known) - 1)
        return at[self.known[place] == shingles[at]]

    def found(self, shingles: np.ndarray, seeds: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
        """Passage, first word, words and similarity of the best window of each passage found."""
        near = defaultdict(list)
        for at, place in zip(seeds.tolist(), np.searchsorted(self.known, shingles[seeds]).tolist()):
            for size in self.lengths[place]:
                near[size].append(at)
        for size, places in near.items():
            window = min(size, len(shingles))
            reach = np.array(places)[:, None] - np.arange(window)
            starts = np.unique(np.clip(reach, 0, len(shingles) - window))
            best: dict[int, tuple[float, int]] = {}
            cuts = np.flatnonzero(np.diff(starts) > window) + 1
            for run in np.split(starts, cuts):
                for a in range(0, len(run), _SPAN):
                    part = run[a:a + _SPAN]
                    span = shingles[part[0]:part[-1] + window]
                    for item, at, score in self._matches(span, part - part[0], size, window):
                        if score > best.get(item, (0.0, 0))[0]:
                            best[item] = score, at + int(part[0])
            for item, (score, at) in best.items():
                yield item, at, window, score

    def _matches(self, span: np.ndarray, starts: np.ndarray, size: int, window: int
                 ) -> Iterator[tuple[int, int, float]]:
        own, filed, members = self.index[size]
        prints = _fingerprints(span, starts, window)
        keys = prints.view(np.uint8).reshape(-1, 8) + _BYTES
        near = defaultdict(set)
        for key in np.unique(keys).tolist():
            if filed[key] < filed[key + 1]:
                rows = np.flatnonzero((keys == key).any(axis=1)).tolist()
                for member in set(members[filed[key]:filed[key + 1]].tolist()):
                    near[member].update(rows)
        for member, rows in near.items():
            rows = np.array(sorted(rows))
            rows = rows[np.bitwise_count(prints[rows] ^ own[member]) <= RADIUS]
            if len(rows):
                item = self.by_length[size][member]
                values, counts = np.unique(self.shingles[item], return_counts=True)
                held = _window_sums(span[:, None] == values, starts[rows], window)
                both = np.minimum(held, counts).sum(axis=1)
                scores = both / (window + size - both)
                top = int(scores.argmax())
                if scores[top] >= self.similarity:
                    yield item, int(starts[rows[top]]), float(scores[top])


def _searched(items: list[tuple[int, str]], similarity: float) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = _Passages(items, similarity)
        for batch in batches:
            ids, hits = batch.column("doc_id"), []
            for first, _, data, offsets in blocks(batch.column("text")):
                words, ranges = word_hashes(data, offsets)
                for row, shingles in enumerate(row_shingles(words, ranges)):
                    if len(seeds := passages.seeds(shingles)):
                        n = int(ranges[row + 1] - ranges[row])
                        for item, at, window, score in passages.found(shingles, seeds):
                            hits.append((ids[first + row].as_py(), passages.ids[item], at,
                                         min(n, window + SHINGLE - 1), score))
            if hits:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, pa.float64() if k == 4 else pa.int64()) for k, x in enumerate(zip(*hits))],
                    names=["doc_id", "item_id", "first_word", "n_words", "similarity"])
    return search


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.75,
                       part_bytes: int = 4 << 20) -> DataFrame:
    """Passages of ``benchmark`` (``item_id``, ``text``) found in ``docs`` (``doc_id``, ``text``).

    Returns one row per document and passage, with the best window: ``first_word``
    (from 0), ``n_words`` and ``similarity``.  A document shorter than a passage
    is compared as a whole.  Texts of one to four words are one shingle of all
    their words, so they match only a text that is equal.  Null and blank texts
    match nothing.

    Tasks hold the benchmark in parts of about ``part_bytes`` of text; a larger
    benchmark takes one pass over the documents for each part.
    """
    items = benchmark.select("item_id", "text").where("item_id IS NOT NULL AND text IS NOT NULL").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = total // part_bytes + 1
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = None
    for part in range(parts):
        held = [(r["item_id"], r["text"]) for r in
                items.where(F.expr(f"pmod(xxhash64(item_id, text), {parts}) = {part}")).collect()]
        hits = texts.mapInArrow(_searched(held, similarity), _HITS) if held else None
        found = hits if found is None else found.union(hits) if hits is not None else found
    return docs.sparkSession.createDataFrame([], _HITS) if found is None else found


def without_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.75) -> DataFrame:
    """``docs`` without the documents that hold a passage of ``benchmark``.

    All columns stay.  Rows without ``doc_id`` cannot be told apart and stay.
    """
    found = saved(benchmark_passages(docs, benchmark, similarity).select("doc_id").distinct(), "contaminated")
    return docs.join(sent_whole(found, 8), "doc_id", "left_anti").select(*docs.columns)
