"""Token counts of whole texts under a word-based byte-pair vocabulary.

A word of n bytes starts as n symbols, and each merge takes one away; so the
count needs no token numbers.  Merges are found with a heap of adjacent pairs by
rank and a linked list of the symbols left.  Counts of common words are kept.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEPT = 400_000
# Python splits at these control characters; tokenizers take them as text, like any other.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
_AS_TEXT = dict.fromkeys(map(ord, _SEPARATORS), "\x01")


def _byte_names() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary file."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class Vocabulary:
    """Merge ranks, word pattern and special strings of a tokenizer description."""

    def __init__(self, description: str) -> None:
        spec = json.loads(description)
        model = spec["model"]
        steps = [s["type"] for s in spec["normalizer"]["normalizers"]]
        splits = [s["type"] for s in spec["pre_tokenizer"]["pretokenizers"]]
        if model["type"] != "BPE" or steps != ["NFC", "Replace", "Lowercase"] or splits != ["Split", "ByteLevel"]:
            raise ValueError("only lower-casing byte-pair vocabularies with word ends are supported")
        self.ids = model["vocab"]
        self.end = model["end_of_word_suffix"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.ranks = {self.ids[a] << 32 | self.ids[b]: rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [self.ids[a + b] for a, b in pairs]
        self.inner = [self.ids[c] for c in _byte_names()]
        self.last = [self.ids[c + self.end] for c in _byte_names()]
        self.word = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = regex.compile("|".join(
            regex.escape(t["content"]) for t in sorted(spec["added_tokens"], key=lambda t: -len(t["content"]))) or r"(?!)")
        self.known = _Counts(self)

    def word_tokens(self, word: str) -> int:
        """Tokens of one word: its bytes less the merges that apply."""
        data = word.encode()
        symbols = [self.inner[b] for b in data]
        symbols[-1] = self.last[data[-1]]
        n = tokens = len(symbols)
        rank_of, merged = self.ranks.get, self.merged
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        # The rank of each symbol's pair with the next one, -1 if they don't merge.
        pairs = [rank_of(a << 32 | b, -1) for a, b in zip(symbols, symbols[1:])] + [-1]
        heap = [rank << 32 | i for i, rank in enumerate(pairs) if rank >= 0]
        heapify(heap)
        while heap:
            lowest = heappop(heap)
            rank, i = lowest >> 32, lowest & 0xFFFFFFFF
            if pairs[i] != rank:
                continue
            tokens -= 1
            gone = after[i]
            symbols[i], pairs[i], pairs[gone] = merged[rank], -1, -1
            after[i] = k = after[gone]
            if k < n:
                before[k] = i
                pairs[i] = rank = rank_of(symbols[i] << 32 | symbols[k], -1)
                if rank >= 0:
                    heappush(heap, rank << 32 | i)
            if (h := before[i]) >= 0:
                pairs[h] = rank = rank_of(symbols[h] << 32 | symbols[i], -1)
                if rank >= 0:
                    heappush(heap, rank << 32 | h)
        return tokens

    def count(self, text: str) -> int:
        text, specials = self.special.subn(" ", text)
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        if any(c in text for c in _SEPARATORS):
            text = text.translate(_AS_TEXT)
        tokens = specials + sum(map(self.known.__getitem__, text.split()))
        if len(self.known) > _KEPT:
            self.known = _Counts(self, self.known)
        return tokens


class _Counts(dict):
    """Tokens of runs of text without spaces, computed when first asked for."""

    def __init__(self, vocabulary: Vocabulary, older: _Counts | None = None) -> None:
        self.vocabulary = vocabulary
        self.older = dict(older or {})

    def __missing__(self, chunk: str) -> int:
        count = self.older.get(chunk)
        if count is None:
            words = self.vocabulary.word.findall(chunk)
            count = self.vocabulary.word_tokens(chunk) if words == [chunk] else sum(map(self.__getitem__, words))
        if len(chunk) <= 64:
            self[chunk] = count
        return count


_loaded: dict[str, Vocabulary] = {}


def _counted(description: str) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if description not in _loaded:
            _loaded.clear()
            _loaded[description] = Vocabulary(description)
        vocabulary = _loaded[description]
        for batch in batches:
            counts = [vocabulary.count(t.as_py() or "") for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(counts, pa.int64())], names=[*batch.schema.names[:-1], "n_tokens"])
    return count


def count_tokens(docs: DataFrame, vocabulary_file: str, limit: int = 2048) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of each row of ``docs``.

    ``vocabulary_file`` is a tokenizer description (JSON) that the Spark driver
    can open.  Counts equal those of the ``tokenizers`` library without begin
    and end tokens; the vocabulary's special strings inside a text count as one
    token each.  A null text counts as empty.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        description = file.read()
    rows = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    kind = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_bytes LONG, n_tokens LONG"
    return (rows.mapInArrow(_counted(description), kind)
            .withColumn("over_limit", F.col("n_tokens") > limit))
