"""Faults of conversations, and the cheapest edits that bring them into order.

A conversation is in order if it is empty, or an optional system turn is followed by
user and assistant turns in pairs.  Which edits mend it depends on the roles and faults
of its turns alone, so each turn becomes one symbol.  Equal runs of symbols are common
to many conversations: Re-Pair replaces the most frequent pair of neighbours by a new
symbol until no pair repeats.  For each such rule one small matrix tells what it costs
to get from any state of the grammar to any other, and by which edits.  It is the
min-plus product of the matrices of the rule's two parts, worked out once for all
conversations that hold the rule.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, CUT_SHORT = 3, 4, 3, 3

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
_NONE, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = {_NONE: "u", _SYSTEM: "u", _USER: "a", _ASSISTANT: "u"}
_AFTER = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}

_BLANKS = r" \t\n\u000B\f\r"

# Edits are texts of K, R, D and I, or pairs of edits.
Edits = str | tuple
Matrix = dict[tuple[int, int], tuple[int, Edits]]


def re_pair(rows: list[list[int]], start: int) -> list[tuple[int, int]]:
    """Replaces pairs of neighbours that occur twice or more, most frequent first, in ``rows``.

    Returns the pairs; the k-th became the symbol ``start + k``.
    """
    symbols, before, after, firsts = [], [], [], []
    where = defaultdict(set)
    for row in rows:
        first = len(symbols)
        firsts.append(first if row else -1)
        symbols += row
        before += [i - 1 for i in range(first, len(symbols))]
        after += [i + 1 for i in range(first, len(symbols))]
        if row:
            before[first] = after[-1] = -1
        for i in range(first, len(symbols) - 1):
            where[symbols[i], symbols[i + 1]].add(i)
    heap, rules = [(-len(places), pair) for pair, places in where.items()], []
    heapify(heap)
    while heap:
        count, pair = heappop(heap)
        places = where[pair]
        if len(places) < 2:
            continue
        if len(places) != -count:
            heappush(heap, (-len(places), pair))
            continue
        new, touched = start + len(rules), set()
        rules.append(pair)
        for i in sorted(places):
            j = after[i]
            if j < 0 or (symbols[i], symbols[j]) != pair:
                continue  # its first symbol went into the pair before
            h, k = before[i], after[j]
            if h >= 0:
                where[symbols[h], symbols[i]].discard(h)
                where[symbols[h], new].add(h)
                touched.add((symbols[h], new))
            if k >= 0:
                where[symbols[j], symbols[k]].discard(j)
                where[new, symbols[k]].add(i)
                touched.add((new, symbols[k]))
                before[k] = i
            symbols[i], symbols[j], after[i] = new, -1, k
        where[pair] = set()
        for p in touched:
            heappush(heap, (-len(where[p]), p))
    for row, i in zip(rows, firsts):
        row.clear()
        while i >= 0:
            row.append(symbols[i])
            i = after[i]
    return rules


def _earlier(a: Edits, b: Edits) -> bool:
    """Whether the edits ``a`` come before ``b`` in the order of their letters."""
    left, right = [a], [b]
    while left and right:
        x, y = left.pop(), right.pop()
        if x is y:
            continue
        if isinstance(x, tuple) or isinstance(y, tuple):
            left += reversed(x) if isinstance(x, tuple) else [x]
            right += reversed(y) if isinstance(y, tuple) else [y]
            continue
        n = min(len(x), len(y))
        if x[:n] != y[:n]:
            return x < y
        left += [x[n:]] if x[n:] else []
        right += [y[n:]] if y[n:] else []
    return len(left) < len(right)


def _product(a: Matrix, b: Matrix) -> Matrix:
    """The cheapest way over both parts between each two states; of equal costs the earliest.

    Edits of equal cost over the same turns never begin one with the other, so the
    order of two ways stays the same whatever is put before or behind them.
    """
    best: Matrix = {}
    for (i, k), (cost_a, edits_a) in a.items():
        for j in range(4):
            if (k, j) in b:
                cost, edits = b[k, j]
                cost += cost_a
                edits = (edits_a, edits) if edits_a and edits else edits_a or edits
                known = best.get((i, j))
                if known is None or cost < known[0] or cost == known[0] and _earlier(edits, known[1]):
                    best[i, j] = cost, edits
    return best


def _inserts() -> Matrix:
    ways: Matrix = {(i, i): (0, "") for i in range(4)}
    for i in range(4):
        at, edits = i, ""
        for _ in range(2):
            at, edits = _AFTER[_NEXT[at]], edits + "I"
            ways.setdefault((i, at), (INSERT * len(edits), edits))
    return ways


def _turn(symbol: str) -> Matrix:
    """Ways over one turn: its role's initial (a capital if it was cut short), or ``-`` to delete it."""
    ways: Matrix = {(i, i): (DELETE, "D") for i in range(4)}
    if symbol != "-":
        extra = CUT_SHORT * symbol.isupper()
        for i in range(4):
            for role, cost, edit in ((_NEXT[i], REROLE, "R"), (symbol.lower(), 0, "K")):
                if role == _NEXT[i] or role == "s" and i == _NONE:
                    ways[i, _AFTER[role]] = cost + extra, edit
    return _product(_inserts(), ways)


def _text(edits: Edits) -> str:
    parts, left = [], [edits]
    while left:
        x = left.pop()
        if isinstance(x, tuple):
            left += reversed(x)
        else:
            parts.append(x)
    return "".join(parts)


def _roles(symbols: str, audit: str) -> str:
    """The initial of the role that each edit leaves; ``-`` where it deletes."""
    state, turn, roles = _NONE, iter(symbols), []
    for edit in audit:
        symbol = next(turn).lower() if edit != "I" else ""
        role = "-" if edit == "D" else symbol if edit == "K" else _NEXT[state]
        state = _AFTER.get(role, state)
        roles.append(role)
    return "".join(roles)


def cheapest_edits(sequences: list[str]) -> dict[str, tuple[int, str, str]]:
    """Cost, edits and resulting roles for each sequence of turn symbols."""
    names = sorted(set(sequences))
    rows = [[ord(symbol) for symbol in name] for name in names]
    matrices = {ord(symbol): _turn(symbol) for symbol in set("".join(names))}
    for k, (a, b) in enumerate(re_pair(rows, 256), 256):
        matrices[k] = _product(matrices[a], matrices[b])
    found, inserts = {}, _inserts()
    for name, row in zip(names, rows):
        way: Matrix = {(_NONE, _NONE): (0, "")}
        for symbol in row:
            way = _product(way, matrices[symbol])
        way = _product(way, inserts)
        cost, edits = way[_NONE, _ASSISTANT]
        empty = way.get((_NONE, _NONE))
        if empty and (empty[0] < cost or empty[0] == cost and _earlier(empty[1], edits)):
            cost, edits = empty
        audit = _text(edits)
        found[name] = cost, audit, _roles(name, audit)
    return found


_PLAN = pa.struct([("cost", pa.int64()), ("audit", pa.string()), ("roles", pa.string())])


def _planned(symbols: pa.Array) -> pa.Array:
    rows = symbols.to_pylist()
    plans = cheapest_edits(rows)
    return pa.array([dict(zip(("cost", "audit", "roles"), plans[s])) for s in rows], _PLAN)


def turn_faults(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role`` and ``text`` of each row, with its place and its fault.

    ``place`` counts the rows of a conversation from 1, by ``turn`` (nulls first), then
    role and text.  ``fault`` is the first that applies: ``blank`` (no visible character),
    ``duplicate`` (an earlier row has the same role and text), ``truncated`` (the last
    visible character is not one of ``.!?``); else null.  ``new_turn`` and ``illegal`` tell
    whether the turn number is new, and whether the role may not follow the one before.
    """
    rows = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    seen = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    visible = F.expr(f"trim(TRAILING '{_BLANKS}' FROM text)")
    pair = F.concat(F.left(F.lag("role").over(order), F.lit(1)), F.left("role", F.lit(1)))
    fault = (F.when(visible == "", "blank").when(F.row_number().over(seen) > 1, "duplicate")
             .when(~F.right(visible, F.lit(1)).isin(".", "!", "?"), "truncated"))
    return rows.withColumns({
        "place": F.row_number().over(order),
        "new_turn": F.expr("turn IS NOT NULL") & ~F.col("turn").eqNullSafe(F.lag("turn").over(order)),
        "illegal": ~F.coalesce(pair.isin("su", "ua", "au"), F.lit(True)),
    }).withColumn("fault", fault)


def repair_plans(faults: DataFrame) -> DataFrame:
    """What is wrong with each conversation of ``turn_faults``, and how to mend it at least cost.

    Returns ``conv_id``; ``gaps`` (turn numbers missing between the first and the last);
    counts of ``blank``, ``duplicate`` and ``truncated`` turns and of ``illegal``
    successions; the least ``cost``; ``audit``, one letter per edit: Keep, Rerole (to user
    or assistant), Delete, Insert (an empty turn); and ``roles``, the initial of the role
    that each edit leaves.  Blank and duplicate turns must go.  Of edits that cost the same
    the first by letter are taken.  Only the symbols of a conversation's turns, a byte
    each, meet in one row.
    """
    initial = F.left("role", F.lit(1))
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    symbol = (F.when(F.col("fault").isin("blank", "duplicate"), "-")
              .when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial))
    counts = {name: F.count_if(F.coalesce(F.col("fault") == name, F.lit(False)))
              for name in ("blank", "duplicate", "truncated")}
    talks = faults.groupBy("conv_id").agg(
        F.coalesce(F.expr("max(turn) - min(turn) + 1 - count_if(new_turn)"), F.lit(0)).cast("long").alias("gaps"),
        *[n.alias(name) for name, n in counts.items()], F.count_if("illegal").alias("illegal"),
        F.array_sort(F.collect_list(F.struct("place", symbol.alias("symbol")))).alias("symbols"))
    planned = F.arrow_udf(_planned, "cost LONG, audit STRING, roles STRING")
    symbols = F.array_join(F.transform("symbols", lambda s: s["symbol"]), "")
    return talks.withColumn("plan", planned(symbols)).select(*talks.columns[:-1], "plan.*")


def repaired_turns(faults: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns that the plans leave: ``conv_id``, ``place`` (in order), ``edit``, ``role``, ``text``."""
    edits = plans.select("conv_id", F.posexplode(F.zip_with(
        F.split("audit", ""), F.split("roles", ""),
        lambda edit, initial: F.struct(edit.alias("edit"), initial.alias("initial"))))).where("col.edit <> ''")
    taken = F.count_if(F.col("col.edit") != "I").over(Window.partitionBy("conv_id").orderBy("pos"))
    edits = edits.select("conv_id", F.col("pos").alias("at"), "col.*", F.when(
        F.col("col.edit") != "I", taken).cast("int").alias("place")).where("edit <> 'D'")
    said = faults.select("conv_id", "place", F.col("role").alias("said_by"), F.col("text").alias("said"))
    given = F.when(F.col("initial") == "u", "user").otherwise("assistant")
    return edits.join(said, ["conv_id", "place"], "left").select(
        "conv_id", F.col("at").alias("place"), "edit",
        F.when(F.col("edit") == "K", F.col("said_by")).otherwise(given).alias("role"),
        F.coalesce("said", F.lit("")).alias("text"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, digest = None, hashlib.sha256()
    for batch in batches:
        ids, sums = [], []
        for conv_id, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist()):
            if conv_id != current:
                if current is not None:
                    ids.append(current)
                    sums.append(digest.hexdigest())
                current, digest = conv_id, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(line.encode())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sums, pa.string())],
                                         names=["conv_id", "sha256"])
    if current is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([digest.hexdigest()])],
                                         names=["conv_id", "sha256"])


def conversation_sums(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's lines ``role:text`` in order of ``place``; texts pass in a stream."""
    lines = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "place",
                         F.concat("role", F.lit(":"), "text").alias("line"))
    return (lines.repartition("conv_id").sortWithinPartitions("conv_id", "place")
            .mapInArrow(_digests, "conv_id LONG, sha256 STRING"))

