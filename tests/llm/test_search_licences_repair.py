"""Lexical search, licence scans and conversation repair against brute force, on small made-up tables."""

import hashlib
import itertools
import math
import random
import re
from collections import Counter

import pytest

from airlens.llm import conversation_repair as repair
from airlens.llm import lexical_search, license_scan

# ---- conversation repair


def brute_force_edits(symbols):
    """The cheapest edits by trying all that cost no more than the best known."""
    best = (4 * len(symbols) + 1, "")  # deleting every turn costs less
    in_order = re.compile("(s?(ua)+)?")
    stack = [(0, 0, "", "")]
    while stack:
        i, cost, audit, roles = stack.pop()
        if cost > best[0] or len(roles) > 2 * len(symbols) + 2:
            continue
        if i == len(symbols) and in_order.fullmatch(roles):
            best = min(best, (cost, audit))
        for r in "ua":
            stack.append((i, cost + 3, audit + "I", roles + r))
        if i < len(symbols):
            x = symbols[i]
            stack.append((i + 1, cost + 4, audit + "D", roles))
            if x != "-":
                extra = 3 * x.isupper()
                stack.append((i + 1, cost + extra, audit + "K", roles + x.lower()))
                for r in "ua":
                    stack.append((i + 1, cost + 3 + extra, audit + "R", roles + r))
    return best


def test_edits_are_the_cheapest_and_first():
    names = ["".join(x) for n in range(3) for x in itertools.product("suaoSUAO-", repeat=n)]
    r = random.Random(1)
    names += ["".join(r.choices("suaAU-", k=3)) for _ in range(60)]
    for name, (cost, audit, _) in repair.cheapest_edits(names).items():
        assert (cost, audit) == brute_force_edits(name), name


def test_rules_spell_out_the_rows():
    r = random.Random(2)
    rows = [[r.randrange(3) for _ in range(r.randrange(40))] for _ in range(30)] + [[1] * 17, []]
    made = [list(x) for x in rows]
    rules = repair.re_pair(made, 100)

    def spelled(x):
        return [x] if x < 100 else [z for y in rules[x - 100] for z in spelled(y)]

    assert [[z for y in row for z in spelled(y)] for row in made] == rows
    pairs = Counter(p for row in made for p in zip(row, row[1:]) if p[0] != p[1])
    assert rules and max(pairs.values()) == 1


def test_conversations_are_mended(spark):
    # Made-up conversations with faults of each kind.
    said = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."), (1, 1, "assistant", "Hello."), (1, 4, "user", "and"),
            (2, None, "system", "Be kind."), (2, 0, "assistant", "Yes!"), (3, 5, None, None), (None, 0, "user", "x")]
    turns = spark.createDataFrame(said, "conv_id long, turn long, role string, text string")
    faults = repair.turn_faults(turns)
    plans = repair.repair_plans(faults)
    got = {r.conv_id: r for r in plans.collect()}
    assert set(got) == {1, 2, 3}
    assert tuple(got[1])[1:8] == (2, 0, 1, 1, 1, 8, "KKDD")
    assert tuple(got[2])[1:8] == (0, 0, 0, 0, 1, 3, "KIK")
    assert tuple(got[3])[1:8] == (0, 1, 0, 0, 0, 4, "D")
    mended = repair.repaired_turns(faults, plans)
    lines = {1: "user:Hi.\nassistant:Hello.", 2: "system:Be kind.\nuser:\nassistant:Yes!"}
    assert {r.conv_id: r.sha256 for r in repair.conversation_sums(mended).collect()} == {
        i: hashlib.sha256(x.encode()).hexdigest() for i, x in lines.items()}
    assert repair.repair_plans(repair.turn_faults(turns.limit(0))).count() == 0


# ---- licences

NOT_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return NOT_WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def test_notices_match_a_plain_search(spark):
    texts = ["Under the MIT  License.\nApache-License, cc by-nc 4.0", None, "", "mitlicense", "éMIT License mit\tlicense",
             "the GNU\nGeneral Public License" * 3, "CC BY", "x" * 3_000_000 + " cc by"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    notices = {**license_scan.COMMON_NOTICES, **license_scan.MORE_NOTICES}
    for r in license_scan.find_licences(docs).collect():
        w = words(texts[r.doc_id])
        want = {(p, i) for p in notices for i in range(len(w)) if w[i:i + len(p.split())] == p.split()}
        assert r.n_words == len(w) and {(n.phrase, n.word) for n in r.notices} == want
        assert r.labels == sorted({notices[p] for p, _ in want})


@pytest.mark.parametrize("text, labels, freedom, read", [
    (b"MIT", "mit", 1, "MIT"),
    (b"GPL-2.0-only OR MIT AND AGPL-3.0 */ x", "agpl gpl mit", 0.5, "GPL-2.0-only OR MIT AND AGPL-3.0"),
    (b"(GPL-2.0+ or MIT) and MPL-2.0\nand AGPL-3.0", "gpl mit mpl", 0.75, "(GPL-2.0+ or MIT) and MPL-2.0"),
    (b"GPL-2.0 WITH Classpath-exception-2.0 AND CC-BY-NC-4.0", "cc-by-nc gpl", 0.2, None),
    (b"GPL-2.0 WITH Classpath-exception-2.0", "gpl", 0.75, None),
    (b"((MIT OR Odd-1", "mit odd-1", 1, None),
    (b"MIT AND (", "mit", 1, None),
    (b"MIT) AND GPL-3.0", "mit", 1, "MIT"),
])
def test_licence_expressions(text, labels, freedom, read):
    found, end = license_scan.evaluate(text)
    assert (" ".join(sorted(found.labels)), found.freedom) == (labels, freedom)
    assert read is None or text[:end].decode() == read


def test_identifier_tags(spark):
    rows = [(1, "// é SPDX-License-Identifier: Apache-2.0 OR GPL-3.0\ncode"), (2, "SPDX-License-Identifier:\n"), (3, "no")]
    got = license_scan.find_licences(spark.createDataFrame(rows, "doc_id int, text string")).orderBy("doc_id").collect()
    assert [[e.expression for e in r.expressions] for r in got] == [["Apache-2.0 OR GPL-3.0"], [], []]
    assert [(r.labels, r.freedom) for r in got] == [(["apache", "gpl"], 1.0), ([], 0.0), ([], 0.0)]


# ---- search

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_ranking(docs, items, k):
    bags = [(i, Counter(words(t))) for i, t in docs]
    n_docs, total = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    df = Counter(t for _, b in bags for t in b)
    out = []
    for item, text in items:
        scored = []
        for doc, bag in bags:
            m = 25 + 75 * bag.total() * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m))
                        for t in words(text))
            if score and doc is not None:
                scored.append((-score, doc))
        out += [(item, r, doc, -s) for r, (s, doc) in enumerate(sorted(scored)[:k], 1)]
    return out


def test_ranking_matches_all_pairs(spark, monkeypatch):
    r = random.Random(4)
    common, rare = ["the", "of", "and", "in"], [f"w{i}" for i in range(300)]
    docs = [(i, " ".join(r.choice(common if r.random() < 0.7 else rare) for _ in range(r.randrange(1, 60))))
            for i in range(900)]
    docs += [(1000 + i, docs[i][1].upper()) for i in range(60)]  # ties
    docs += [(2000, None), (2001, ""), (2002, "?!"), (None, "the w1 w2"), (2003, "w5 é—w5 " * 5000)]
    items = [(i, " ".join(r.choices(common + rare[:60], k=20))) for i in range(12)]
    items += [(50, "unknown words"), (51, ""), (52, "é—w5 the the")]
    monkeypatch.setattr(lexical_search, "_RARE", 20)
    got = lexical_search.rank_documents(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
        spark.createDataFrame(items + [(None, "the"), (53, None)], "item_id long, text string"))
    assert sorted(tuple(x) for x in got.collect()) == plain_ranking(docs, items, 10)


def test_ranking_in_parts_and_of_nothing(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "b c")], "doc_id long, text string")
    items = spark.createDataFrame([(i, "b c") for i in range(5)], "item_id long, text string")
    whole = lexical_search.rank_documents(docs, items).collect()
    assert sorted(lexical_search.rank_documents(docs, items, part_bytes=4).collect()) == sorted(whole) and len(whole) == 10
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0
