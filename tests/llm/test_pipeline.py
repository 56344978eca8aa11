"""The stages of the corpus pipeline on a small made-up corpus, one after another."""

import random

import pytest

import corpus_pipeline
from airlens.llm import fuzzy_lines, mixing, sharding, site_quality

WORDS = "stone river light cloud amber field north quiet paper window garden silver".split()


def prose(seed, n):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + str(r.randrange(60)) for _ in range(n))


def test_stages_keep_clean_documents(spark, tmp_path):
    item = prose(900, 40)
    rows = [(i, prose(i, 60), "en" if i % 3 else "fr", f"site{i % 4}", 0) for i in range(60)]
    rows += [(100 + i, "## $$ ** " * 15, "en", "site1", 0) for i in range(20)]
    rows += [(200, rows[0][1], "fr", "site0", 0), (201, rows[1][1] + " more", "en", None, None),
             (202, prose(7, 30) + " " + item + " " + prose(8, 30), "en", "site2", 0), (203, None, None, None, None)]
    labels = [(i, 1, 0) for i in range(0, 60, 2)] + [(100 + i, 0, 0) for i in range(10)]
    tables = {"documents": (rows, "doc_id long, text string, lang string, source string, n_chars long"),
              "labels": (labels, "doc_id long, quality int, toxic int"),
              "benchmark": ([(1, item)], "item_id long, text string")}
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in got}
    assert set(range(60)) <= kept and not kept & {*range(100, 120), 200, 201, 202}
    sizes = [sum(r.shard == s for r in got) for s in range(40)]
    assert sum(sizes) == len(got) and max(sizes) - min(sizes) <= 1


@pytest.mark.parametrize("apply, names", [
    (lambda d: sharding.shuffle_into_shards(d, 3), ["_file", "_POSITION", "_rows", "_place"]),
    (lambda d: mixing.mixed(d, d.selectExpr("doc_id", "2.0 AS rate")), ["_copy", "_copies", "rate"]),
    (lambda d: site_quality.keep_good(d.selectExpr("*", "'s' AS source", "'en' AS lang"),
                                      d.selectExpr("doc_id", "CAST(doc_id % 2 AS INT) AS quality")), ["_host", "_path"]),
    (lambda d: fuzzy_lines.without_repeated_lines(d), ["_gone", "_doc", "text_key"]),
])
def test_other_columns_may_have_any_names(spark, apply, names):
    rows = [(i, prose(i, 30) if i % 2 else "$ # " * 9, *[f"{n}{i}" for n in names]) for i in range(12)]
    got = apply(spark.createDataFrame(rows, ["doc_id", "text", *names])).collect()
    assert got and all(r[n] == f"{n}{r.doc_id}" for r in got for n in names)
