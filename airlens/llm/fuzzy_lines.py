"""Removal of lines that repeat, exactly or nearly, across documents.

Lines are compared as sequences of words, without regard to spacing, ASCII
punctuation and the case of A-Z.  The allowed edits cut a line into few pieces, so
two linked lines always have a run of words in common: half a line, or a run of known
length.  From every such run the same short passage is indexed.  Lines that share a
passage are compared by edit distance, and the first line of each connected set stays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .linking import compared_in_blocks, hashed_components, in_blocks
from .tables import held, saved, sent_whole, unused
from .words import blocks, mix, shingles, word_hashes

#: Words of text for each part of the index; a part is matched in memory.
PART_WORDS = 4_000_000

#: Lines after a line in its block that are looked at when the index is built.
COMPARED = 64

#: Up to so many allowed edits, the kinds of words that two lines have tell unlike ones apart.
TOLD_APART = 20

_STEP = np.uint64(0x9E3779B97F4A7C15)
_WORDS = "doc_id LONG, text_key LONG, line INT, key LONG, n_words INT, odd LONG, odd_too LONG"


def _without_marks(data: np.ndarray) -> np.ndarray:
    """Bytes of text with spaces for ASCII punctuation."""
    marks = data - np.uint8(33) < 15
    for first, n in ((58, 7), (91, 6), (123, 4)):
        marks |= data - np.uint8(first) < n
    return np.where(marks, np.uint8(32), data)


def _line_rows(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For blocks of rows: each line's row and number, all word hashes, word ranges and line keys."""
    for first, _, data, offsets in blocks(texts):
        starts = np.union1d(np.flatnonzero(data == 10) + 1, offsets[:-1][np.diff(offsets) > 0])
        starts = starts[starts < len(data)]
        hashes, ranges = word_hashes(_without_marks(data), np.append(starts, len(data)))
        row = np.searchsorted(offsets, starts, "right") - 1
        number = np.arange(len(starts)) - np.searchsorted(row, row)
        place = np.arange(len(hashes)) - np.repeat(ranges[:-1], np.diff(ranges))
        told = mix(hashes + (place + 1).astype(np.uint64) * _STEP)
        full = np.diff(ranges) > 0
        keys = np.add.reduceat(told, ranges[:-1][full]) if full.any() else np.empty(0, np.uint64)
        ranges = np.append(ranges[:-1][full], len(hashes))
        yield first + row[full], number[full], hashes, ranges, keys


def _half_blocks(hashes: np.ndarray, ranges: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Hashes of the first and the last half of lines, as cut for a partner of ``longer`` words.

    A single edit leaves one half of the longer line whole.
    """
    first, end = ranges[:-1], ranges[1:]
    sizes = end - first
    place = np.arange(len(hashes)) - np.repeat(first, sizes)
    ahead = np.append(np.uint64(0), np.cumsum(mix(hashes + place.astype(np.uint64) * _STEP)))
    place = np.repeat(sizes, sizes) - place
    behind = np.append(np.uint64(0), np.cumsum(mix(hashes - place.astype(np.uint64) * _STEP)))
    half = longer // 2
    told = np.stack([ahead[first + half] - ahead[first], behind[end] - behind[end - longer + half]], axis=1)
    return mix(told + longer[:, None].astype(np.uint64))


def _run_blocks(hashes: np.ndarray, ranges: np.ndarray, run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Line, hash and place of one passage from each run of ``run`` words: the first with the least hash.

    Neighbouring runs mostly have the same one, which is told once.  The last array tells
    the passage before it in its line and how far back that is; it is 0 for the first one.
    """
    size = max(run // 2, 1)
    told = shingles(hashes, size)
    # The low half of each number is the passage's place.
    ranked = told >> np.uint64(32) << np.uint64(32) | np.arange(len(told), dtype=np.uint64)
    least = ranked[:max(len(hashes) - run + 1, 0)].copy()
    for k in range(1, run - size + 1):
        np.minimum(least, ranked[k:k + len(least)], out=least)
    line = np.repeat(np.arange(len(ranges) - 1), np.diff(ranges))[:len(least)]
    new = np.arange(len(least)) + run <= ranges[1:][line]
    new[1:] &= (least[1:] != least[:-1]) | (line[1:] != line[:-1])
    line, at = line[new], least[new].astype(np.uint32).astype(np.int64)
    told, ahead = told[at], np.zeros(len(at), np.uint64)
    ahead[1:] = np.where(line[1:] == line[:-1], mix(told[:-1] + np.diff(at).astype(np.uint64) * _STEP), np.uint64(0))
    return line, told, at - ranges[:-1][line], ahead


def _blocks(hashes: np.ndarray, ranges: np.ndarray, percent: int) -> tuple[np.ndarray, ...]:
    """All blocks under which lines may meet a partner of their length or longer.

    Returns each one's line and hash, the words before it and from it on, and what is ahead of it.  Halves stand
    at a known place, which their hash covers; they count as having no words around them.
    """
    sizes = np.diff(ranges)
    found = [tuple(np.empty(0, kind) for kind in (np.int64, np.uint64, np.int64, np.int64, np.uint64))]

    def part(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return hashes[np.repeat(chosen, sizes)], np.append(0, np.cumsum(sizes[chosen]))

    for more in (0, 1):
        chosen = (sizes + more) * (100 - percent) // 100 == 1
        if chosen.any():
            told = _half_blocks(*part(chosen), sizes[chosen] + more)
            none = np.zeros(told.size, np.int64)
            found.append((np.repeat(np.flatnonzero(chosen), 2), told.ravel(), none, none, none.astype(np.uint64)))
    least = sizes * (100 - percent) // 100
    most = sizes * 100 // percent * (100 - percent) // 100
    edits = 2
    while (most >= edits).any():
        # For partners that allow ``edits`` to ``2 * edits - 1`` edits.
        chosen = (most >= edits) & (least < 2 * edits)
        if chosen.any():
            # So many edits leave ``edits + 1`` pieces, with ``percent`` of the words at least.
            run = -(-edits * percent // ((100 - percent) * (edits + 1)))
            line, told, before, ahead = _run_blocks(*part(chosen), run)
            line = np.flatnonzero(chosen)[line]
            found.append((line, mix(told + np.uint64(edits)), before, sizes[line] - before, ahead))
        edits *= 2
    return tuple(map(np.concatenate, zip(*found)))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Position, key and length of each line, and a bit for each of 128 kinds of words: whether their number is odd.

    An edit changes two of the bits at most.
    """
    for batch in batches:
        for row, number, hashes, ranges, keys in _line_rows(batch.column("text")):
            bits, half = np.uint64(1) << (hashes & np.uint64(63)), hashes >> np.uint64(6) & np.uint64(1)
            odd = [np.bitwise_xor.reduceat(bits * x, ranges[:-1]) if len(keys) else keys for x in (half, np.uint64(1) - half)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(row), batch.column("text_key").take(row),
                 pa.array(number, pa.int32()), pa.array(keys.view(np.int64)), pa.array(np.diff(ranges), pa.int32()),
                 *(pa.array(x.view(np.int64)) for x in odd)],
                names=["doc_id", "text_key", "line", "key", "n_words", "odd", "odd_too"])


def _index(percent: int, parts: int) -> Callable:
    """Blocks of lines, packed by part of the index.

    An entry has the low half of the block's hash, the line's key, the numbers of words
    before the block and from it on, and a hash of what is ahead of it in the line.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, hashes, ranges, keys in _line_rows(batch.column("text")):
                line, told, before, after, ahead = _blocks(hashes, ranges, percent)
                ahead = np.where(ahead == 0, keys[line], ahead)
                new = np.zeros(len(keys), bool)
                new[np.unique(keys, return_index=True)[1]] = True
                line, told, before, after, ahead = (x[new[line]] for x in (line, told, before, after, ahead))
                place = ((told >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)
                order = np.argsort(place, kind="stable")
                held, first = np.unique(place[order], return_index=True)
                ends = pa.array(np.append(first, len(order)), pa.int32())
                entries = (told.astype(np.uint32).view(np.int32), keys[line].view(np.int64),
                           before.astype(np.int32), after.astype(np.int32), ahead.astype(np.uint32).view(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(held, pa.int32()), *(pa.ListArray.from_arrays(ends, pa.array(x[order])) for x in entries)],
                    names=["part", "told", "nodes", "before", "after", "ahead"])
    return index


def _shared(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Lines of each block of one part of the index in which two or more may be near.

    Near lines have a block in common with nearly as many words before it and after it: the
    differences are edits.  Lines with the same ahead of a block have met there already, so
    a pair counts only in the first block of each stretch that it shares.  ``head`` is the
    smallest line that may be near among those shortly before.
    """
    def shared(part: pa.Table) -> pa.Table:
        names = ("told", "nodes", "before", "after", "ahead")
        told, *rest = (pc.list_flatten(part[c]).to_numpy() for c in names)
        order = np.argsort(told, kind="stable")
        same = told[order][1:] == told[order][:-1]
        order = order[np.append(False, same) | np.append(same, False)]
        order = order[np.lexsort((rest[1][order], rest[0][order], told[order]))]
        told, nodes, before, after, ahead = (x[order] for x in (told, *rest))
        # Copies of a line are one, and so are a line's places in a block: it then counts as being at any place.
        new = np.ones(len(told), bool)
        new[1:] = (told[1:] != told[:-1]) | (nodes[1:] != nodes[:-1])
        start = np.flatnonzero(new)
        many = np.maximum.reduceat(before, start) > before[start] if len(start) else np.empty(0, bool)
        told, nodes, before, after, ahead = (x[start] for x in (told, nodes, before, after, ahead))
        before, after = np.where(many, -1, before), np.where(many, before + after + 1, after)
        ahead = np.where(many, nodes.astype(np.int32), ahead)
        _, block, sizes = np.unique(told, return_inverse=True, return_counts=True)
        most = (before + after).astype(np.int64) * (100 - percent) // 100
        kept, heads = sizes[block] > COMPARED, nodes.copy()
        first = np.arange(len(told))
        for k in range(1, COMPARED):
            first = first[first + k < len(told)]
            first = first[block[first] == block[first + k]]
            if not len(first):
                break
            a, b = first, first + k
            shift, longer = before[a] - before[b], before[a] + after[a] - before[b] - after[b]
            shift = np.where(many[a] | many[b], 0, shift)
            near = (np.abs(shift) + np.abs(longer - shift) <= np.maximum(most[a], most[b])) & (ahead[a] != ahead[b])
            a, b = a[near], b[near]
            kept[a] = kept[b] = True
            heads[b] = nodes[a]
        bucket = np.int64(part["part"][0].as_py()) << 32 | told.view(np.uint32).astype(np.int64)
        return pa.table({"cluster": bucket[kept], "node": nodes[kept], "head": heads[kept],
                         "before": before[kept], "after": after[kept], "ahead": ahead[kept]})
    return shared


def _spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each line as two strings with one character per word, so that edits count words.

    The characters stem from different parts of a word's hash.  Lines must be alike in both
    strings, which one pair of unlike words in 2**40 is by chance.
    """
    for batch in batches:
        for _, _, hashes, ranges, keys in _line_rows(batch.column("text")):
            told, again = (((hashes >> np.uint64(shift)) % np.uint64(1 << 20)).astype("<u4") + (1 << 16) for shift in (0, 20))
            told, again = told.tobytes().decode("utf-32-le"), again.tobytes().decode("utf-32-le")
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)),
                 pa.array([told[a:b] + again[a:b] for a, b in zip(ranges[:-1].tolist(), ranges[1:].tolist())], pa.string())],
                names=["key", "words"])


def _edit_distance(a: str, b: str) -> int:
    """Levenshtein distance; each row of the table is held as the bits of two numbers."""
    at: dict[str, int] = {}
    for i, letter in enumerate(a):
        at[letter] = at.get(letter, 0) | 1 << i
    every, last, distance = (1 << len(a)) - 1, 1 << len(a) >> 1, len(a)
    up, down = every, 0
    for letter in b:
        same = at.get(letter, 0)
        across = (((same & up) + up) ^ up) | same
        more, less = down | ~(across | up) & every, up & across
        distance += bool(more & last) - bool(less & last)
        more, less = more << 1 | 1, less << 1
        up, down = (less | ~(same | down | more)) & every, more & (same | down) & every
    return distance


def _halves(lines: pa.ChunkedArray) -> tuple[list[str], list[str]]:
    """The two strings of each line."""
    both = lines.to_pylist()
    return [t[:len(t) // 2] for t in both], [t[len(t) // 2:] for t in both]


def _bags(told: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Line and code of every word; the repeats of a word in its line have codes of their own."""
    line = np.repeat(np.arange(len(told)), [len(t) for t in told])
    code = line << 32 | np.frombuffer("".join(told).encode("utf-32-le"), "<u4").astype(np.int64)
    code.sort()
    repeat = np.arange(len(code)) - np.searchsorted(code, code)
    return line, (code & 0x1FFFFF) | repeat << 21


def _likeness(percent: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Links between two blocks of lines; edit distances are taken only where enough words are shared."""
    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple[int, int]] = []
        if left.num_rows and right.num_rows:
            # Sorted by length, the lines that can be near one are neighbours.
            right = right.take(pc.sort_indices(pc.utf8_length(right["value"])))
            theirs, theirs_again = _halves(right["value"])
            holder, codes = _bags(theirs)
            n = right.num_rows + 1
            held = np.sort(codes * n + holder)
            groups = right["own"].to_numpy()
            sizes, nodes = np.array([len(t) for t in theirs]), right["node"].to_pylist()
            ours, ours_again = _halves(left["value"])
            line, mine = _bags(ours)
            ends = np.searchsorted(line, np.arange(left.num_rows + 1))
            for i, (node, own, text) in enumerate(zip(left["node"].to_pylist(), left["own"].to_pylist(), ours)):
                a = np.searchsorted(100 * sizes, percent * len(text))
                b = np.searchsorted(percent * sizes, 100 * len(text), "right")
                row = mine[ends[i]:ends[i + 1]] * n
                first, last = np.searchsorted(held, row + a), np.searchsorted(held, row + b)
                hits = last - first
                at = np.arange(hits.sum()) + np.repeat(first - np.cumsum(hits) + hits, hits)
                longer = np.maximum(sizes[a:b], len(text))
                most = longer * (100 - percent) // 100
                near = (longer - np.bincount(held[at] % n - a, minlength=b - a) <= most) & (groups[a:b] != own)
                linked = set()
                for j in (np.flatnonzero(near) + a).tolist():
                    if (groups[j] not in linked and _edit_distance(text, theirs[j]) <= most[j - a]
                            and _edit_distance(ours_again[i], theirs_again[j]) <= most[j - a]):
                        linked.add(groups[j])
                        found.append((node, nodes[j]))
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()),
                         "b": pa.array([b for _, b in found], pa.int64())})
    return compare


@contextmanager
def _brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Lets Spark remove the shuffle files of each query run inside as soon as it ends.

    Every step is written to a table, so nothing reads them again.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _linked_lines(texts: DataFrame, firsts: DataFrame, index: DataFrame, percent: int) -> DataFrame:
    """Connected groups of near lines: ``node`` and ``component``, for linked lines.

    First every line is compared with the head of each of its blocks, which joins most
    near copies with few pairs.  Then all pairs of a block that may still join two groups
    are compared, but for pairs within its largest group.
    """
    facts = sent_whole(firsts.selectExpr("key AS node", "at.doc_id AS doc", "n_words AS n", "odd", "odd_too"), 48)
    most = f"CAST(greatest(l.n, r.n) * {100 - percent} DIV 100 AS INT)"
    alike = (f"abs(l.n - r.n) <= {most} AND "
             f"bit_count(l.odd ^ r.odd) + bit_count(l.odd_too ^ r.odd_too) <= 2 * {most}")
    pair = ("l.node AS a", "r.node AS b", "l.n AS n_a", "r.n AS n_b", "l.doc AS doc_a", "r.doc AS doc_b")

    def spelt(wanted: DataFrame) -> DataFrame:
        """``node`` and ``value``, its words in both spellings, of the lines ``node`` in documents ``doc``."""
        return (texts.join(sent_whole(wanted.selectExpr("doc AS doc_id"), 8), "doc_id", "left_semi").select("text")
                .mapInArrow(_spell, "node LONG, value STRING")
                .join(sent_whole(wanted.select("node"), 8), "node", "left_semi").dropDuplicates(["node"]))

    def confirm(pairs: DataFrame) -> DataFrame:
        pairs = saved(pairs, "pairs")
        wanted = saved(pairs.selectExpr("a AS node", "doc_a AS doc").union(pairs.select("b", "doc_b")).distinct(), "wanted")
        within = f"CAST(greatest(n_a, n_b) * {100 - percent} DIV 100 AS INT)"
        with held(spelt(wanted), "spelt") as told:
            return saved(pairs.join(told.toDF("a", "w_a"), "a").join(told.toDF("b", "w_b"), "b")
                         .where(" AND ".join(f"levenshtein({part}(w_a, n_a), {part}(w_b, n_b), {within}) >= 0"
                                             for part in ("left", "right"))).select("a", "b"), "links")

    tried = index.where("node <> head").selectExpr("head", "node AS tail").distinct()
    tried = tried.join(facts.alias("l"), F.expr("head = l.node")).join(facts.alias("r"), F.expr(f"tail = r.node AND {alike}"))
    links = confirm(tried.selectExpr(*pair))
    groups = saved(hashed_components(links), "groups")
    named = saved(index.drop("head").join(sent_whole(groups, 16), "node", "left")
                  .withColumn("own", F.coalesce("component", "node")).drop("component"), "clusters")
    sizes = named.groupBy("cluster", "own").count().groupBy("cluster").agg(
        F.sum("count").alias("size"), F.max(F.struct("count", "own")).alias("top"))
    # In a block of two, the only pair has been tried.
    open_ = saved(sizes.where("size > 2 AND size > top.count")
                  .selectExpr("cluster", "top.own AS main", "CAST(ceil(size / 1024) AS INT) AS parts"), "open")
    if open_.isEmpty():
        return groups
    rows = saved(named.join(sent_whole(open_, 24), "cluster").join(facts, "node"), "open-lines")
    left, right = in_blocks(rows)
    near = (f"(least(l.before, r.before) < 0 OR abs(l.before - r.before) + abs(l.after - r.after) <= "
            f"greatest(l.before + l.after, r.before + r.after) * {100 - percent} DIV 100)")
    pairs = left.alias("l").join(right.alias("r"), F.expr(
        f"l.cluster = r.cluster AND l.q = r.q AND l.r = r.r AND l.own <> r.own AND l.ahead <> r.ahead AND {near} AND {alike} "
        f"AND (r.own = r.main OR l.node < r.node) AND (l.parts = 1 OR {most} <= {TOLD_APART})"))
    links = groups.toDF("a", "b").union(confirm(pairs.selectExpr(*pair).distinct()))
    # A long line's partner may be shorter by the edits allowed.
    many = rows.where(f"parts > 1 AND 100 * n >= {percent} * {TOLD_APART * 100 // (100 - percent)}")
    if not many.isEmpty():
        told = spelt(saved(many.select("node", "doc").distinct(), "wanted"))
        links = links.union(compared_in_blocks(saved(many.join(told, "node"), "compared"), _likeness(percent)))
    return hashed_components(links)


def repeated_lines(docs: DataFrame, percent: int = 90) -> DataFrame:
    """Lines of ``docs`` (``doc_id``, ``text``) that repeat an earlier one.

    Two lines are linked if their word sequences are equal, or if the edit
    distance between them, in words, is at most ``100 - percent`` percent of the
    longer one.  Of each connected group the first line by ``doc_id`` and line
    number stays; the others are returned as ``doc_id``, ``text_key`` (a hash of
    the text), ``line`` (from 0), ``first_doc`` and ``first_line``.

    Lines without words and rows without ``doc_id`` take no part.  Rows with equal
    ``doc_id`` and text are one document.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"),
                        "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    lines = saved(texts.mapInArrow(_describe, _WORDS), "lines")
    place = F.struct("doc_id", "line", "text_key")
    firsts = saved(lines.groupBy("key", "n_words", "odd", "odd_too").agg(
        F.min(place).alias("at"), F.max(place).alias("last")), "distinct-lines")
    spark = docs.sparkSession
    spread = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = max(spread, (lines.agg(F.sum("n_words")).first()[0] or 0) // PART_WORDS)
    packed = texts.select("text").mapInArrow(
        _index(percent, parts), "part INT, told ARRAY<INT>, nodes ARRAY<LONG>, before ARRAY<INT>, after ARRAY<INT>, ahead ARRAY<INT>")
    with _brief_shuffles(spark):
        index = saved(packed.groupBy("part").applyInArrow(
            _shared(percent), "cluster LONG, node LONG, head LONG, before INT, after INT, ahead INT"), "shared")
        groups = saved(_linked_lines(texts, firsts, index, percent), "groups")
    named = firsts.join(sent_whole(groups.withColumnRenamed("node", "key"), 16), "key", "left").select("key", "at", "last", "component")
    linked = named.where("component IS NOT NULL")
    heads = linked.groupBy("component").agg(F.min("at").alias("head"))
    alone = named.where("component IS NULL AND at <> last").select("key", F.col("at").alias("head"))
    repeats = saved(linked.join(heads, "component").select("key", "head").union(alone), "repeats")
    return (lines.join(sent_whole(repeats, 40), "key").where(place != F.col("head"))
            .selectExpr("doc_id", "text_key", "line", "head.doc_id AS first_doc", "head.line AS first_line"))


def without_repeated_lines(docs: DataFrame, percent: int = 90) -> DataFrame:
    """``docs`` with ``text`` cut to the lines that do not repeat an earlier one.

    Adds ``lines_removed``, in place of a column of that name.  All rows stay; a
    text may become empty.
    """
    docs = docs.drop("lines_removed")
    lines, doc, key = unused(docs, "_gone", "_doc", "_text")
    gone = saved(repeated_lines(docs, percent).groupBy("doc_id", "text_key").agg(F.collect_set("line").alias(lines))
                 .withColumnsRenamed({"doc_id": doc, "text_key": key}), "removed-lines")
    joined = docs.join(sent_whole(gone, 64), (F.col("doc_id") == F.col(doc))
                       & (F.xxhash64("text") == F.col(key)), "left")
    left = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains(lines, i)), "\n")
    return joined.withColumn("text", F.when(F.col(lines).isNull(), F.col("text")).otherwise(left)).select(
        *docs.columns, F.greatest(F.size(lines), F.lit(0)).alias("lines_removed"))
