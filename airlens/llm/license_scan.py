"""Licences that texts name, by notice phrases and by identifier tags.

One Aho-Corasick pass over a text's words finds every notice phrase and every
``SPDX-License-Identifier`` tag.  The expression behind a tag is evaluated with a
shunting-yard parser: of licences joined by "or" the freest counts, of those joined
by "and" the strictest, and "with" (an exception) eases the one before it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import blocks

#: The phrases of the four most common notices, and their labels.
COMMON_NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Other notice phrases and their labels.
MORE_NOTICES = {
    "bsd license": "bsd",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "creative commons zero": "cc0",
    "eclipse public license": "epl",
    "gnu affero general public license": "agpl",
    "gnu lesser general public license": "lgpl",
    "isc license": "isc",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
}
#: How freely a text under each licence may be used, from 0 (not at all) to 1.
FREEDOM = {
    "apache": 1.0, "bsd": 1.0, "cc0": 1.0, "cc-by": 1.0, "isc": 1.0, "mit": 1.0,
    "epl": 0.75, "lgpl": 0.75, "mpl": 0.75,
    "cc-by-sa": 0.5, "gpl": 0.5,
    "agpl": 0.4,
    "cc-by-nc": 0.2, "cc-by-nd": 0.2,
}

_TAG = "spdx license identifier"
_RANK = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(rb"[ \t:]*([()]|[\w.+-]+)")
_SPACE = 32
#: Each byte in lower case, or a space where it belongs to no word.
_FOLDED = np.array([b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else _SPACE
                    for b in range(256)], np.uint8)

_NOTICE = pa.struct([("phrase", pa.string()), ("label", pa.string()), ("word", pa.int64())])
_EXPRESSION = pa.struct([("expression", pa.string()), ("labels", pa.list_(pa.string())),
                         ("freedom", pa.float64()), ("word", pa.int64())])
_FOUND = ("doc_id LONG, n_words LONG, notices ARRAY<STRUCT<phrase: STRING, label: STRING, word: LONG>>,"
          " expressions ARRAY<STRUCT<expression: STRING, labels: ARRAY<STRING>, freedom: DOUBLE, word: LONG>>")


class Licence(NamedTuple):
    labels: frozenset[str]
    freedom: float


def _named(identifier: str) -> Licence:
    """The licence of an identifier; versions and suffixes don't matter."""
    name = identifier.lower()
    known = [x for x in FREEDOM if name == x or name.startswith((x + "-", x + "+"))]
    label = max(known, key=len, default=name)
    return Licence(frozenset([label]), FREEDOM.get(label, 0.0))


def _joined(operator: str, a: Licence, b: Licence) -> Licence:
    if operator == "with":
        return Licence(a.labels, (a.freedom + 1) / 2)
    return Licence(a.labels | b.labels, (max if operator == "or" else min)(a.freedom, b.freedom))


def evaluate(text: bytes, at: int = 0, end: int | None = None) -> tuple[Licence, int] | None:
    """The licence expression of ``text`` from ``at`` on, and where it ends.

    It ends where the grammar allows no further token, at the latest with the line.
    Open brackets are closed there, and an operator that lacks its right side is
    ignored.  None if there is no licence.
    """
    values: list[Licence] = []
    waiting: list[str] = []
    end = len(text) if end is None else end
    depth, operand = 0, True

    def reduce() -> None:
        b, a = values.pop(), values.pop()
        values.append(_joined(waiting.pop(), a, b))

    while token := _TOKEN.match(text, at, end):
        word = token[1].decode("latin-1")
        rank = _RANK.get(word.lower())
        if operand != (word == "(" or word != ")" and rank is None) or word == ")" and not depth:
            break
        if word == "(":
            waiting.append(word)
            depth += 1
        elif word == ")":
            while waiting[-1] != "(":
                reduce()
            waiting.pop()
            depth -= 1
        elif rank:
            while waiting and _RANK.get(waiting[-1], 0) >= rank:
                reduce()
            waiting.append(word.lower())
            operand = True
        else:
            values.append(_named(word))
            operand = False
        at = token.end()
    if not values:
        return None
    while operand and waiting:
        operand = waiting.pop() == "("
    while waiting:
        if waiting[-1] == "(":
            waiting.pop()
        else:
            reduce()
    return values[0], at


def _automaton() -> ahocorasick.Automaton:
    phrases = ahocorasick.Automaton()
    for phrase, label in {**COMMON_NOTICES, **MORE_NOTICES, _TAG: ""}.items():
        phrases.add_word(phrase, (phrase, label))
    phrases.make_automaton()
    return phrases


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    phrases = _automaton()
    for batch in batches:
        for first, end, data, offsets in blocks(batch.column("text")):
            counts, notices, expressions = [], [], []
            folded = _FOLDED[data]
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                row = folded[a:b]
                word = np.zeros(b - a + 2, bool)
                word[1:-1] = row != _SPACE
                edges = np.flatnonzero(word[1:] != word[:-1])
                starts, ends = edges[::2], edges[1::2]
                counts.append(len(starts))
                # Words parted by single spaces, and where each then starts.
                text = row[word[1:-1] | word[:-2]].tobytes().decode("latin-1")
                places = np.cumsum(ends - starts + 1) - (ends - starts + 1)
                found, tags = [], []
                for last, (phrase, label) in phrases.iter(text):
                    at = last + 1 - len(phrase)
                    n = int(np.searchsorted(places, at))
                    if n == len(places) or places[n] != at or text[last + 1:last + 2] not in ("", " "):
                        continue
                    if label:
                        found.append((phrase, label, n))
                    else:
                        tags.append((n, int(ends[n + 2])))
                notices.append(found)
                raw = data[a:b].tobytes() if tags else b""
                read = [(n, at, evaluate(raw, at)) for n, at in tags]
                expressions.append([
                    (raw[at:x[1]].decode("utf-8", "replace").strip(" \t:"), sorted(x[0].labels), x[0].freedom, n)
                    for n, at, x in read if x])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, end - first), pa.array(counts, pa.int64()),
                 pa.array([[dict(zip(("phrase", "label", "word"), x)) for x in r] for r in notices], pa.list_(_NOTICE)),
                 pa.array([[dict(zip(("expression", "labels", "freedom", "word"), x)) for x in r]
                           for r in expressions], pa.list_(_EXPRESSION))],
                names=["doc_id", "n_words", "notices", "expressions"])


def find_licences(docs: DataFrame) -> DataFrame:
    """Licence notices and licence expressions in the whole text of each document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Words are runs
    of letters, digits and characters beyond ASCII, A-Z as a-z; a notice is found where
    the words of its phrase stand one after another, whatever parts them.  Returns, per
    row of ``docs``:

    * ``n_words``;
    * ``notices``: phrase, label and first word (from 0) of each, in text order;
    * ``expressions``: what stands behind each identifier tag, the labels of its
      licences, its freedom and the tag's first word;
    * ``labels``: all labels, each once, in order;
    * ``freedom``: how freely the text may be used under all that it names (see
      ``FREEDOM``); 0 if it names no licence.

    A null text counts as empty.  Identifiers that are not known become labels as they
    are, in lower case, with freedom 0.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = texts.mapInArrow(_scan, _FOUND)
    known = F.create_map(*[F.lit(x) for pair in FREEDOM.items() for x in pair])
    labels = F.array_sort(F.array_distinct(F.concat(
        F.transform("notices", lambda n: n["label"]), F.flatten(F.transform("expressions", lambda e: e["labels"])))))
    freedom = F.array_min(F.concat(F.transform("notices", lambda n: known[n["label"]]),
                                   F.transform("expressions", lambda e: e["freedom"])))
    return found.withColumns({"labels": labels, "freedom": F.coalesce(freedom, F.lit(0.0))})


def common_notices(notices: Column) -> Column:
    """Those of ``notices`` whose phrase is one of ``COMMON_NOTICES``."""
    return F.filter(notices, lambda n: n["phrase"].isin(*COMMON_NOTICES))
