"""Document rates that bring domains to target shares of a corpus.

A word model fitted to a labelled table tells how likely each document belongs
to each domain.  A document's words count towards every domain by those
probabilities.  Rates (how often to use each document, 0 or more) are then fitted
by projected gradient steps so that the expected words of the domains match the
targets.  All work is SQL over the documents.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import saved, sent_whole, unused

_SPACE = r"[ \t-\r]+"


def _words(docs: DataFrame, *keep: str) -> DataFrame:
    words = docs.select(*keep, F.explode(F.split("text", _SPACE)).alias("w")).where("w <> ''")
    return words.select(*keep, F.xxhash64("w").alias("w"))


def _numbers(values: list[float]) -> Column:
    """A constant array, folded into the plan from one string."""
    return F.split(F.lit(",".join(map(repr, values))), ",").cast("array<double>")


def domain_odds(docs: DataFrame, labelled: DataFrame, domains: list[str], max_labels: int = 5_000,
                buckets: int = 4096) -> DataFrame:
    """``doc_id``, ``n_words`` and ``domain_p`` (a probability per domain) of each document.

    ``labelled`` has ``doc_id`` and ``domain``.  The model is fitted to about
    ``max_labels`` of them at most, chosen by a hash of ``doc_id``, on words
    hashed to ``buckets`` groups.  As words of one text depend on each other,
    evidence grows with the square root of their number.  Documents without
    words get the domains' shares among the labelled ones.
    """
    told = labelled.where(F.col("doc_id").isNotNull() & F.col("domain").isin(domains)).select("doc_id", "domain")
    share = max_labels / max(told.count(), 1)
    told = saved(told.where(f"pmod(xxhash64(doc_id), 1000000) < {share * 1e6!r}").distinct(), "labelled")
    seen = told.groupBy("domain").count().collect()
    first = {r["domain"]: r["count"] for r in seen}
    bucket = F.expr(f"CAST(pmod(w, {buckets}) AS INT)")
    counts = (_words(docs.join(told, "doc_id"), "domain").groupBy("domain", bucket.alias("b")).count()).collect()
    weights = {d: [1.0] * buckets for d in domains}
    for r in counts:
        weights[r["domain"]][r["b"]] += r["count"]
    sums = []
    for d in domains:
        total = sum(weights[d])
        sums.append(F.sum(F.get(_numbers([log(x / total) for x in weights[d]]), F.col("b"))).alias(f"s{len(sums)}"))

    texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    scored = (_words(texts, "doc_id").select("doc_id", bucket.alias("b"))
              .groupBy("doc_id").agg(F.count("*").alias("n_words"), *sums))
    scored = texts.select("doc_id").distinct().join(scored, "doc_id", "left").na.fill(0)
    prior = _numbers([log((first.get(d, 0) + 1) / (sum(first.values()) + len(domains))) for d in domains])
    odds = F.array(*[F.get(prior, F.lit(i)) + F.col(f"s{i}") / F.sqrt(F.greatest("n_words", F.lit(1)))
                     for i in range(len(domains))])
    scored = scored.select("doc_id", "n_words", odds.alias("o"))
    scored = scored.withColumn("o", F.transform("o", lambda x: F.exp(x - F.array_max("o"))))
    total = F.aggregate("o", F.lit(0.0), lambda a, x: a + x)
    return scored.select("doc_id", "n_words", F.transform("o", lambda x: x / total).alias("domain_p"))


def fit_rates(odds: DataFrame, domains: list[str], targets: list[float], words: float | None = None,
              tolerance: float = 1e-4, max_steps: int = 60) -> DataFrame:
    """Adds ``rate`` to documents with ``n_words`` and ``domain_p``.

    Least squares over the domains' expected words, each relative to what the
    domain has now.  In the scale set by the documents' lengths the largest
    curvature is exactly 1, so steps of size 1 converge.  A rate depends on a
    document's own probabilities and the domains' errors in each step only, so a
    step is one sum over the table.

    ``targets`` are shares; they are scaled to add up to 1 over the domains that
    have words.  ``words`` is the wanted total; by default, the least for which no
    domain needs fewer words than it has.
    """
    def totals(rate: Column) -> list[float]:
        expected = [F.sum(rate * F.col("n_words") * F.get("domain_p", F.lit(i))) for i in range(len(domains))]
        return [x or 0.0 for x in odds.agg(*[e.alias(f"t{i}") for i, e in enumerate(expected)]).first()]

    have = totals(F.lit(1.0))
    shares = [t if h > 0 else 0.0 for t, h in zip(targets, have)]
    whole = sum(shares)
    if not whole:
        return odds.withColumn("rate", F.lit(1.0))
    shares = [s / whole for s in shares]
    if words is None:
        words = max(h / s for h, s in zip(have, shares) if s > 0)
    wanted = [s * words for s in shares]

    steps: list[float] = []
    rate, now = F.lit(1.0), have
    for _ in range(max_steps):
        errors = [(n - w) / h if h > 0 else 0.0 for n, w, h in zip(now, wanted, have)]
        if max(map(abs, errors)) < tolerance:
            break
        steps += errors
        history = F.transform(F.sequence(F.lit(0), F.lit(len(steps) - len(domains)), F.lit(len(domains))),
                              lambda i: F.slice(_numbers(steps), i + 1, len(domains)))
        rate = F.aggregate(history, F.lit(1.0), lambda r, e: F.greatest(F.lit(0.0), r - F.aggregate(
            F.zip_with("domain_p", e, lambda p, x: p * x), F.lit(0.0), lambda a, x: a + x)))
        now = totals(rate)
    return odds.withColumn("rate", F.round(rate, 6))


def mixing_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float],
                 words: float | None = None) -> DataFrame:
    """``doc_id``, ``n_words``, ``domain_p`` and ``rate`` of each document.

    ``targets`` gives each domain its share of the words.  Rows that repeat a
    ``doc_id`` are one document with the words of all; rows without ``doc_id`` are
    left out.  Null and empty texts have no words and get a rate like others.
    """
    domains = sorted(targets)
    odds = saved(domain_odds(docs, labelled, domains), "domains")
    return fit_rates(odds, domains, [targets[d] for d in domains], words)


def mixed(docs: DataFrame, rates: DataFrame, seed: int = 29, keep_all: bool = False) -> DataFrame:
    """``docs`` with each row repeated by its document's ``rate``.

    A rate of 1.3 gives one copy and, for three documents in ten, a second one;
    which, depends on ``doc_id`` and ``seed`` only.  Rows without a rate stay once.
    Other columns may have any names.  With ``keep_all``, rates under 1 count as 1.
    """
    chance = f"pmod(xxhash64(doc_id, {seed}), 1000000) / 1000000"
    n, copy = unused(docs, "_copies", "_copy")
    copies = rates.select("doc_id", F.expr(
        f"greatest(CAST(floor(rate + {chance}) AS INT), {int(keep_all)})").alias(n))
    return (docs.join(sent_whole(saved(copies, "copies"), 12), "doc_id", "left")
            .withColumn(copy, F.explode(F.expr(f"array_repeat(0, coalesce({n}, 1))")))
            .select(*docs.columns))
