"""Document quality from the text itself and from the site it comes from.

A logistic model of text measures and of the words used, fitted to labelled
documents, gives each document's own evidence.  The mean over a host and over a path of that host tell
how good documents there usually are; each is drawn towards the level above it,
the more so the fewer documents it has and the less such groups differ (empirical
Bayes).  The path's estimate is the prior to which the evidence is added.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

from airlens.operators.models import newton_logit

from .tables import saved, unused
from .words import blocks, word_hashes

_WORDS = 1 << 14  # words are told apart by a hash of so many values
_DOUBT = 10.0  # a word's share of good documents counts like so many usual documents beside its own
_MARKS = b"!#$%&*+/<=>@[\\]^_`{|}~"


def _distinct_words(texts: pa.Array) -> pa.Array:
    ends, found = [0], []
    for _, _, data, offsets in blocks(texts):
        hashes, ranges = word_hashes(data, offsets)
        words = (hashes % np.uint64(_WORDS)).astype(np.int32)
        for a, b in zip(ranges[:-1].tolist(), ranges[1:].tolist()):
            found.append(np.unique(words[a:b]))
            ends.append(ends[-1] + len(found[-1]))
    return pa.ListArray.from_arrays(np.array(ends, np.int32), np.concatenate(found) if found else pa.array([], pa.int32()))


distinct_words = F.arrow_udf(_distinct_words, ArrayType(IntegerType()))
distinct_words.__doc__ = "Hashes of the distinct words of a text."


def _text_measures(texts: pa.Array, leanings: np.ndarray) -> pa.Array:
    rows = []
    for _, _, data, offsets in blocks(texts):
        hashes, ranges = word_hashes(data, offsets)
        size, words = np.diff(offsets), np.diff(ranges)
        at = offsets[:-1]
        padded = np.append(data, np.uint8(0))

        def count(mask: np.ndarray) -> np.ndarray:
            return np.where(size > 0, np.add.reduceat(mask, at, dtype=np.int64), 0)

        upper, digits = count(padded - np.uint8(65) < 26), count(padded - np.uint8(48) < 10)
        marks, lines = count(np.isin(padded, np.frombuffer(_MARKS, np.uint8))), count(padded == 10)
        same = np.append(0, np.cumsum(np.append(False, hashes[1:] == hashes[:-1])[:len(hashes)]))
        again = same[ranges[1:]] - same[ranges[:-1]]
        lean = np.append(0, np.cumsum(leanings[hashes % np.uint64(_WORDS)]))
        of_bytes, of_words = np.maximum(size, 1), np.maximum(words, 1)
        rows.append(np.stack([
            np.log1p(words), np.minimum(size / of_words, 50) / 10, 5 * upper / of_bytes, 5 * digits / of_bytes,
            10 * np.minimum(marks / of_words, 1), np.minimum(10 * again / of_words, 5),
            10 * lines / of_bytes, words < 20, (lean[ranges[1:]] - lean[ranges[:-1]]) / of_words], axis=1))
    found = np.concatenate(rows) if rows else np.empty((0, 9))
    ends = np.arange(len(found) + 1, dtype=np.int32) * 9
    return pa.ListArray.from_arrays(ends, found.ravel())


def text_measures(text: Column, leanings: np.ndarray) -> Column:
    """Nine measures of a text: length, word length, capitals, digits, marks, repeats, lines and words.

    The last is the mean of its words' ``leanings`` (see ``word_leanings``).
    """
    return F.arrow_udf(lambda texts: _text_measures(texts, leanings), ArrayType(DoubleType()))(text)


def word_leanings(labelled: DataFrame) -> np.ndarray:
    """How far each word speaks for a good document, in log odds, by hash of the word.

    ``labelled`` has ``text`` and ``y`` (1 good, 0 bad).  A word's share of good documents is
    drawn towards the usual share, so rare words say little and unknown ones nothing.
    """
    told = labelled.select("y", F.explode(distinct_words("text")).alias("word")).groupBy("word").agg(
        F.sum("y").alias("good"), F.count("*").alias("n")).collect()
    usual = labelled.agg(F.avg("y")).first()[0]
    leanings = np.zeros(_WORDS)
    if told and 0 < usual < 1:
        word, good, n = np.array(told, float).T
        p = (good + _DOUBT * usual) / (n + _DOUBT)
        leanings[word.astype(int)] = np.log(p / (1 - p)) - np.log(usual / (1 - usual))
    return leanings


def _fitted(labelled: DataFrame) -> tuple[np.ndarray, list[float], float] | None:
    """Word leanings, weights of the text measures and the share of good documents.

    Each half of the documents is measured with the leanings learnt from the other, so
    the model sees how much words tell of documents they were not learnt from.  None if
    the labels are not of both kinds.
    """
    halves = [labelled.where(F.expr(f"pmod(xxhash64(doc_id, 'half'), 2) = {k}")) for k in (0, 1)]
    measured = [half.select("doc_id", "y", text_measures("text", word_leanings(other)).alias("m"))
                for half, other in zip(halves, halves[::-1])]
    rows = measured[0].unionAll(measured[1]).orderBy("doc_id", "y", "m").collect()
    weights = newton_logit(np.array([r["m"] for r in rows]), np.array([r["y"] for r in rows], float)) if rows else None
    if weights is None:
        return None
    return word_leanings(labelled), [float(w) for w in weights], float(np.mean([r["y"] for r in rows]))


def _logit(p: Column) -> Column:
    p = F.greatest(F.least(p, F.lit(1 - 1e-9)), F.lit(1e-9))
    return F.log(p / (1 - p))


def _evidence(measures: Column, weights: list[float]) -> Column:
    total = F.lit(weights[0])
    for i, w in enumerate(weights[1:]):
        total = total + F.get(measures, F.lit(i)) * w
    return total


def _shrunk(groups: DataFrame, prior: str, out: str) -> DataFrame:
    """Adds ``out``: each group's mean (``good`` / ``n``) drawn towards ``prior``.

    The weight of the prior, in documents, is the one at which the spread of the
    group means matches what groups of that size would show (method of moments).
    """
    known = groups.agg(
        F.expr(f"sum(n * pow(good / n - {prior}, 2)) / sum(n)").alias("spread"),
        F.expr(f"sum({prior} * (1 - {prior})) / sum(n)").alias("chance"),
        F.expr(f"sum(n * {prior} * (1 - {prior})) / sum(n)").alias("noise")).first()
    between = max((known["spread"] or 0) - (known["chance"] or 0), 1e-9)
    weight = max((known["noise"] or 0) / between - 1, 1.0)
    return groups.withColumn(out, F.expr(f"(good + {weight!r}D * {prior}) / (n + {weight!r}D)"))


def rate_quality(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang",
                 label: str = "quality", max_labels: int = 20_000) -> DataFrame:
    """``docs`` with the probability that each document is good, and what it rests on.

    ``labels`` has ``doc_id`` and ``label`` (1 good, 0 bad).  ``host`` and ``path``
    are columns of ``docs`` that name its site and the part of the site; null is a
    value like others.  Adds ``evidence`` (log odds from the text, 0 for a
    typical document), ``host_quality``, ``path_quality`` and ``p_good``, in place of
    columns of those names.

    The model is fitted to about ``max_labels`` labelled documents at most, chosen
    by a hash of ``doc_id``; all other figures cover all rows.  Null and empty texts
    are rated like other texts of no words.  If the labels are not of both kinds,
    the evidence is 0 and ``p_good`` 0.5 throughout.
    """
    added = ["evidence", "host_quality", "path_quality", "p_good"]
    docs = docs.drop(*added)
    sites = [F.col(host).alias("_host"), F.col(path).alias("_path")]
    told = labels.select("doc_id", F.col(label).cast("int").alias("y")).where("doc_id IS NOT NULL AND y IN (0, 1)")
    share = max_labels / max(told.count(), 1)
    sample = told.where(F.expr(f"pmod(xxhash64(doc_id), 1000000) < {share * 1e6}"))
    fitted = _fitted(saved(docs.select("doc_id", "text").join(sample, "doc_id"), "labelled"))
    if fitted is None:
        return docs.withColumns({a: F.lit(0.0 if a == "evidence" else 0.5) for a in added})
    leanings, weights, usual = fitted
    weights[0] -= float(np.log(usual / (1 - usual)))

    own = F.expr(f"1 / (1 + exp(-(e + {float(np.log(usual / (1 - usual)))!r}D)))")
    paths = saved(docs.select(*sites, _evidence(text_measures("text", leanings), weights).alias("e"))
                  .groupBy("_host", "_path").agg(F.sum(own).alias("good"), F.count("*").alias("n")), "paths")
    hosts = paths.groupBy("_host").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    overall = hosts.agg((F.sum("good") / F.sum("n")).alias("p")).first()["p"]
    hosts = _shrunk(hosts.withColumn("overall", F.lit(overall)), "overall", "host_quality")
    hosts = hosts.select(F.col("_host").alias("_h"), "host_quality")
    paths = _shrunk(paths.join(hosts, F.expr("_host <=> _h")), "host_quality", "path_quality")
    of_host, of_path = unused(docs, "_host", "_path")
    paths = saved(paths.select(F.col("_host").alias(of_host), F.col("_path").alias(of_path), "host_quality",
                               "path_quality"), "sites")

    rated = docs.withColumn("evidence", _evidence(text_measures("text", leanings), weights))
    return (rated.join(paths, F.col(host).eqNullSafe(F.col(of_host)) & F.col(path).eqNullSafe(F.col(of_path)))
            .withColumn("p_good", 1 / (1 + F.exp(-(F.col("evidence") + _logit(F.col("path_quality"))))))
            .select(*docs.columns, *added))


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """``docs`` without the documents whose probability of being good is under ``least``."""
    return rate_quality(docs, labels).where(F.col("p_good") >= least).select(*docs.columns)
