"""Corpus operators against brute force, round trips and odd rows, on small made-up tables."""

import os
import random

import pytest
from pyspark.sql import functions as F

from airlens.session import work_dir
from airlens.llm import chat_format, contamination, fuzzy_lines, html_text, linking, mixing, near_duplicates
from airlens.llm import neighbours, sharding, site_quality, token_counts

WORDS = "stone river light cloud amber field north quiet paper window garden silver".split()


def prose(seed, n):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + str(r.randrange(60)) for _ in range(n))


def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_near_duplicates_match_all_pairs(spark):
    rows = [(i, prose(i, 60)) for i in range(6)]
    for i in range(6, 40):  # copies of two texts with up to four words changed
        words = prose(i % 2, 60).split()
        for k in range(i % 5):
            words[(7 * i + 13 * k) % 60] = f"new{i}"
        rows.append((i, " ".join(words)))
    rows += [(50, None), (51, " \t"), (52, "Two Words"), (53, "two  words"), (None, "x"), (6, rows[6][1])]

    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()

    sets = {i: shingles(t) for i, t in rows if i is not None}
    want = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    want[a] = want[b] = min(want[a], want[b])
    got = near_duplicates.near_duplicate_groups(docs(spark, rows)).collect()
    assert {r.doc_id: r.component_id for r in got} == want
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(s) for i, s in sets.items()}


def test_benchmark_passages(spark):
    item = prose(99, 30)
    changed = item.replace(item.split()[-1], "other")
    rows = [(1, prose(1, 50) + " " + item.upper() + " " + prose(2, 50)), (2, prose(3, 80)), (3, changed),
            (4, None), (5, ""), (None, item)]
    bench = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    found = {r.doc_id: r for r in contamination.benchmark_passages(docs(spark, rows), bench).collect()}
    assert set(found) == {1, 3, None}
    assert (found[1].item_id, found[1].first_word, found[1].n_words, found[1].similarity) == (7, 50, 30, 1.0)
    assert contamination.benchmark_passages(docs(spark, rows), bench.limit(0)).count() == 0


def test_conversations_read_back(spark):
    # Made-up turns that imitate the template's own marks.
    turns = [(1, 1, "assistant", "<|end|>\\<|role|>"), (1, 0, "user", "a\\"), (1, 2, "assistant", "[INST]</s>"),
             (2, 0, None, None), (2, None, "user", "first")]
    made = chat_format.format_conversations(
        spark.createDataFrame(turns, "conv_id int, turn int, role string, text string"))
    read = {r.conv_id: [tuple(t) for t in r.turns] for r in
            made.select("conv_id", chat_format.read_turns(F.col("formatted")).alias("turns")).collect()}
    assert read == {1: [("user", "a\\"), ("assistant", "<|end|>\\<|role|>"), ("assistant", "[INST]</s>")],
                    2: [("user", "first"), ("", "")]}


def test_page_layout():
    page = ("<title>no</title><p>one<p>two <b>bold</b><ul><li>a<li>b</ul><div hidden>no</div>"
            "<table><tr><td>x<td>yy<tr><td>long<td>z</table><script>no()</script>end")
    assert html_text.page_text(page) == "one\n\ntwo bold\n\n- a\n- b\n\nx     yy\nlong  z\n\nend"
    assert html_text.page_text(None) == ""


@pytest.mark.parametrize("page, text", [
    ("<head><title>no</title><p>one<p>two", "one\n\ntwo"),
    ("<html><head><meta charset=utf-8><style>no</style>\n one <b>two</b>", "one two"),
    ("<head><noscript><img src=x>no</noscript><title>no</title></head><body>one", "one"),
])
def test_head_without_end_tag(page, text):
    assert html_text.page_text(page) == text


@pytest.mark.parametrize("page, text", [
    ("one<tr><td>a<td>b</tr>two", "one\na  b\ntwo"),
    ("<table><tr><td>a</table><tr><td>b<td>c<tr><td>d", "a\n\nb  c\nd"),
])
def test_rows_without_table(page, text):
    assert html_text.page_text(page) == text


def test_nearest_vectors_match_brute_force(spark):
    r = random.Random(5)
    rows = [(i, [r.gauss(0, 1) for _ in range(8)]) for i in range(60)]
    odd = [(100, None), (101, [0.0] * 8), (102, [float("nan")] * 8), (103, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = neighbours.nearest_vectors(table, table.where("vec_id % 20 = 0"), k=59).collect()
    for q in (0, 20, 40):
        want = sorted(((-sum(a * b for a, b in zip(rows[q][1], v)), i) for i, v in rows if i != q))
        assert [x.vec_id for x in sorted((x for x in got if x.query_id == q), key=lambda x: x.rank)] == [i for _, i in want]


def test_shards_are_exact(spark):
    rows = docs(spark, [(i % 90, None if i % 7 == 0 else str(i)) for i in range(103)]).withColumn("slot", F.lit("x"))
    got = sharding.shuffle_into_shards(rows, 4).collect()
    assert len(got) == 103
    slots = [sorted(r.slot for r in got if r.shard == s) for s in range(4)]
    assert sorted(map(len, slots)) == [25, 26, 26, 26] and all(s == list(range(len(s))) for s in slots)
    assert sharding.shuffle_into_shards(rows.limit(0), 4).count() == 0


def test_token_counts_equal_the_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", prose(1, 40), "It's <|endoftext|>ÉCOLE Σας\x1c ½ !!", "x" * 5000]
    want = [len(tokenizers.Tokenizer.from_file(file).encode(t or "", add_special_tokens=False).ids) for t in texts]
    got = token_counts.count_tokens(docs(spark, list(enumerate(texts))), file).orderBy("doc_id").collect()
    assert [r.n_tokens for r in got] == want


def test_repeated_lines_go(spark):
    line = prose(4, 20)
    rows = [(1, f"{line}\nown\n\nshort"), (2, f"{line.upper()}\nother"), (3, "Short."), (4, None), (None, "short")]
    got = fuzzy_lines.without_repeated_lines(docs(spark, rows)).collect()
    assert {r.doc_id: r.text for r in got} == {1: rows[0][1], 2: "other", 3: "", 4: None, None: "short"}


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_repeated_lines_match_all_pairs(spark):
    r = random.Random(3)
    lines = [prose(i, n) for i, n in enumerate([9, 10, 12, 19, 30, 45])]
    for i in range(60):  # chains of copies, each one edit away from an earlier line
        words = r.choice(lines).split()
        at = r.randrange(len(words))
        words[at:at + r.randrange(2)] = [f"new{i}"] * r.randrange(2)
        lines.append(" ".join(words))
    split = [x.split() for x in lines]
    first = list(range(len(lines)))
    for _ in range(8):
        for i, a in enumerate(split):
            for j, b in enumerate(split[:i]):
                if first[i] != first[j] and edits(a, b) <= max(len(a), len(b)) // 10:
                    first[i] = first[j] = min(first[i], first[j])
    got = fuzzy_lines.repeated_lines(docs(spark, list(enumerate(lines)))).collect()
    assert {x.doc_id: x.first_doc for x in got} == {i: f for i, f in enumerate(first) if i != f}
    assert all(fuzzy_lines._edit_distance(a, b) == edits(a, b) for a in lines[:9] for b in lines[:9])


def changed_pairs(n_words, n_pairs):
    """Lines in pairs, the second with one word in ten changed."""
    r = random.Random(n_words)
    for i in range(n_pairs):
        words = prose(1000 * n_words + i, n_words).split()
        yield " ".join(words)
        for at in r.sample(range(n_words), n_words // 10):
            words[at] = f"new{at}"
        yield " ".join(words)


@pytest.mark.parametrize("n_words", [60, 400])
def test_every_changed_copy_of_a_long_line_goes(spark, n_words):
    rows = list(enumerate(changed_pairs(n_words, 300)))
    got = fuzzy_lines.repeated_lines(docs(spark, rows)).collect()
    assert {x.doc_id: x.first_doc for x in got} == {i: i - 1 for i in range(1, 600, 2)}


def test_every_changed_copy_of_a_middling_line_goes(spark):
    lines = [*changed_pairs(20, 600), *changed_pairs(30, 600)]
    got = fuzzy_lines.repeated_lines(docs(spark, list(enumerate(lines)))).collect()
    assert {x.doc_id: x.first_doc for x in got} == {i: i - 1 for i in range(1, 2400, 2)}


def test_lines_that_differ_in_two_of_ten_words_stay(spark):
    # Of a thousand numbered words, no two may count as the same word.
    same = "one two three four five six seven eight"
    lines = [f"{same} term{i} w{i}" for i in range(1000)]
    assert fuzzy_lines.repeated_lines(docs(spark, list(enumerate(lines)))).count() == 0


def test_changed_copies_of_repetitive_lines_go(spark):
    r = random.Random(8)
    lines = []
    for i in range(60):
        words = (["go", "now"] * 30)[:r.choice([24, 36, 50])] if i % 2 else ["a", "b", "c"] * 12
        for _ in range(r.randrange(6)):
            at = r.randrange(len(words))
            words[at:at + r.randrange(2)] = [f"new{r.randrange(9)}"] * r.randrange(2)
        lines.append(words)
    first = list(range(len(lines)))
    linked = [(i, j) for i, a in enumerate(lines) for j, b in enumerate(lines[:i])
              if edits(a, b) <= max(len(a), len(b)) // 10]
    for _ in lines:
        for i, j in linked:
            first[i] = first[j] = min(first[i], first[j])
    got = fuzzy_lines.repeated_lines(docs(spark, [(i, " ".join(x)) for i, x in enumerate(lines)])).collect()
    assert {x.doc_id: x.first_doc for x in got} == {i: f for i, f in enumerate(first) if i != f}


def test_lines_that_share_a_passage_elsewhere_take_little_disk(spark):
    # The same eight words stand at another place in each line, so no two lines are near.
    lines = []
    for i in range(900):
        words = prose(i, 80).split()
        words[i % 9 * 8:i % 9 * 8 + 8] = "one two three four five six seven eight".split()
        lines.append(" ".join(words))
    folder = work_dir(spark).removeprefix("file:")

    def used():
        return sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(folder) for f in files)

    before = used()
    assert fuzzy_lines.repeated_lines(docs(spark, list(enumerate(lines)))).count() == 0
    assert used() - before < sum(map(len, lines))


def test_a_line_that_repeats_a_phrase_counts_once_in_a_block(spark):
    # Made up for the test: a phrase repeated hundreds of times, with a word or two of its own.
    lines = [f"w{i} " + "go on now " * 150 + f"v{i}" for i in range(80)]
    folder = f"{work_dir(spark)}/shared"

    def entries():
        return spark.read.parquet(f"{folder}/*").count()

    fuzzy_lines.repeated_lines(docs(spark, [(1, "a b")]))
    before = entries()
    got = fuzzy_lines.repeated_lines(docs(spark, list(enumerate(lines)))).collect()
    assert {x.doc_id: x.first_doc for x in got} == {i: 0 for i in range(1, 80)}
    assert entries() - before < 40 * len(lines)


def test_components_of_hashed_nodes_are_those_of_all_passes(spark):
    r = random.Random(5)
    nodes = [r.randrange(-2**63, 2**63) for _ in range(600)]
    edges = [(nodes[i], nodes[i + 1]) for i in range(599) if i % 100 != 99] + [(nodes[0], nodes[0])]
    r.shuffle(edges)
    got = linking.hashed_components(spark.createDataFrame(edges, "a long, b long").repartition(40)).collect()
    assert {x.node: x.component for x in got} == {x: min(nodes[i // 100 * 100:i // 100 * 100 + 100]) for i, x in enumerate(nodes)}
    assert len(got) == len(nodes)


def test_mixing_meets_targets(spark):
    rows = [(i, " ".join((["red", "blue"] if i % 4 else ["sol", "mar"]) * 20)) for i in range(80)] + [(90, None)]
    labelled = spark.createDataFrame([(i, "a" if i % 4 else "b") for i in range(80)], "doc_id long, domain string")
    got = mixing.mixing_rates(docs(spark, rows), labelled, {"a": 0.5, "b": 0.5}).collect()
    words = [sum(r.rate * r.n_words * r.domain_p[k] for r in got) for k in (0, 1)]
    assert words[0] / sum(words) == pytest.approx(0.5, abs=1e-3) and len(got) == 81


def test_quality_on_held_out_documents(spark):
    rows = [(i, "s", None, prose(i, 40) if i % 3 else "## $$ ** " * 15) for i in range(120)]
    table = spark.createDataFrame(rows, "doc_id long, source string, lang string, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(60)], "doc_id long, quality int")
    rated = site_quality.rate_quality(table, labels).collect()
    assert all((r.p_good >= 0.5) == (r.doc_id % 3 > 0) for r in rated) and len(rated) == 120
    assert site_quality.keep_good(table, labels.limit(0)).count() == 120


def test_quality_learns_from_words(spark):
    """Texts made up for the test; good and bad ones are alike in all but their words."""
    r = random.Random(12)
    kinds = [[f"{k}{a}{b}" for a in "abcdefgh" for b in "klmnopqr"] for k in "xz"]
    rows = [(i, "s", "en", " ".join(r.choice(kinds[i % 2]) for _ in range(30))) for i in range(400)]
    rows.append((1000, "s", "en", "unheard of words " * 10))
    table = spark.createDataFrame(rows, "doc_id long, source string, lang string, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    rated = {x.doc_id: x.p_good for x in site_quality.rate_quality(table, labels).collect()}
    assert all((rated[i] >= 0.5) == (i % 2 == 1) for i in range(200, 400)) and len(rated) == 401
