"""Toxicity scores, source audit and conversation tree against plain re-computations."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallymatch.llm import divergence, prefix_tree, scan, toxicity

SCHEMA = "doc_id long, text string, total double, score string"  # the last two clash with names the operator uses


def invented_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choice("abcdefgé") for _ in range(rng.randint(2, 7))) for _ in range(count)]


@pytest.fixture(scope="module")
def rated():
    """Invented texts; one in five is marked toxic and holds one of three invented insults or words of one stem."""
    rng = random.Random(11)
    common = invented_words(rng, 200)
    rows = []
    for i in range(1500):
        words = [rng.choice(common) for _ in range(rng.randint(5, 120))]
        if i % 5 == 0:
            words.insert(rng.randrange(len(words)), rng.choice(["vilex", "grotz", "snurk", "blorb" + rng.choice(common)]))
        elif i % 50 == 1:
            words += ["vilex", "thistle"]  # a plant, not an insult
        rows.append((i, " ".join(words), 0.0, "s"))
    return rows


def test_held_out_texts_are_rated_rightly(spark, rated):
    docs = spark.createDataFrame(rated, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(1500) if i % 3] + [(None, 1), (4, None)], "doc_id long, toxic int")
    lexicon = toxicity.learn(docs, labels)
    assert toxicity.fold("vilex thistle") in lexicon.exceptions
    got = {r[0]: r[1] for r in toxicity.score(docs, lexicon).select("row.doc_id", "score").collect()}
    held_out = range(0, 1500, 3)
    assert sum((got[i] >= 0.7) == (i % 5 == 0) for i in held_out) >= 0.97 * len(held_out)

    odd = [(1, None), (2, ""), (3, "GR0TZ!"), (4, "gгotz"), (5, "grоtz"), (6, "ｇｒｏｔｚ"), (7, "a gro​tz"), (8, "grotzen"), (8, "grotz")]
    rows = toxicity.score(spark.createDataFrame([(i, t, 0.0, "s") for i, t in odd], SCHEMA), lexicon).select("row.doc_id", "row.text", F.col("score") >= 0.7).collect()
    assert {(r[0], r[1]) for r in rows if r[2]} == {(3, "GR0TZ!"), (5, "grоtz"), (6, odd[5][1]), (7, odd[6][1]), (8, "grotz")}
    assert len(rows) == len(odd)


def test_given_phrases_are_harmless(spark, rated):
    docs = spark.createDataFrame(rated, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(1500)], "doc_id long, toxic int")
    lexicon = toxicity.learn(docs, labels, exceptions=["Grotz, the river"])
    found = toxicity.hits(toxicity.automaton(lexicon.weights, lexicon.exceptions), toxicity.fold("on grotz the river stood grotz"))
    assert list(found) == [len(" on grotz the river stood")]


def test_without_labels_every_text_scores_low(spark, rated):
    docs = spark.createDataFrame(rated[:20], SCHEMA)
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score(docs, toxicity.learn(docs, none)).agg(F.max("score")).first()[0] < 0.1
    assert toxicity.score(docs.where("false"), toxicity.learn(docs.where("false"), none)).count() == 0


def differences(rows: list[tuple]) -> set[tuple]:
    """The source audit, term by term."""
    held, uses = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        held[lang or ""].update(set(words))
        uses[lang or "", source or ""].update(words)
    out = set()
    for lang in {lang for lang, _ in uses}:
        terms = [t for t, n in held[lang].items() if n >= 3]

        def shares(counts, terms=terms):
            return {t: 1 + 10**9 * (counts[t] + 1) // (sum(counts[x] for x in terms) + len(terms)) for t in terms}

        sources = {s: shares(c) for (lg, s), c in uses.items() if lg == lang}
        whole = shares(sum((c for (lg, _), c in uses.items() if lg == lang), Counter()))
        for s, p in sources.items():
            pairs = sorted((-sum((p[t] - q[t]) ** 2 // q[t] for t in terms), o.encode(), o) for o, q in sources.items() if o != s)
            more = sorted((-((p[t] - whole[t]) ** 2 // whole[t]), t.encode(), t) for t in terms if uses[lang, s][t] and p[t] > whole[t])[:7]
            for part, ranked in (("pair", pairs), ("term", more)):
                out |= {(lang, s, part, item, -value, i) for i, (value, _, item) in enumerate(ranked, 1)}
    return out


def test_sources_differ_as_counted_term_by_term(spark):
    rng = random.Random(12)
    common = invented_words(rng, 300)
    rows = [
        (" ".join(rng.choice(common[: 20 * (1 + i % 15)]).title() for _ in range(rng.randint(0, 90))), rng.choice(["de", "en", None]), rng.choice(["a", "b", "c", None]))
        for i in range(300)
    ]
    rows += [(None, "fr", "a"), ("", "fr", "b"), ("one, two", "es", "a"), *rows[:20], ("word " * 5000, "en", "d")]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "text string, lang string, source string, value int, n int")
    got = divergence.audit_sources(docs, most_terms=7).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == differences(rows)
    assert divergence.audit_sources(docs.where("false")).count() == 0


def test_terms_of_long_texts_are_not_cut(spark, monkeypatch):
    monkeypatch.setattr(divergence, "PIECE", 7)
    docs = spark.createDataFrame([("abc defghijklmnopq, rst é uvw", "x", "y")], "text string, lang string, source string")
    assert {r["term"] for r in divergence.term_counts(docs).collect()} == {"abc", "defghijklmnopq", "rst", "é", "uvw"}


def merged(turns: dict[int, list[tuple]]) -> set[tuple]:
    """The conversation tree, built from all prefixes in memory."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(list)
    for c, said in sorted(turns.items()):
        ends[tuple(said)].append(c)
        for d in range(len(said) + 1):
            members[tuple(said[:d])].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    inside: dict[tuple, tuple] = {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        inside[node] = (sum(inside[k][0] for k in children[node]) or 1, own + sum(inside[k][1] for k in children[node]))
    return {
        (m[0], len(n), members[n[:-1]][0] if n else None, len(m), len(children[n]), *inside[n], hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest())
        for n, m in members.items()
    }


@pytest.mark.parametrize("block", [1, 50, 1 << 18])
def test_conversations_share_their_first_turns(spark, block):
    """The turns are made up; many conversations are equal, and one is much longer than all others."""
    rng = random.Random(13)
    said = {c: [(rng.choice(["user", ""]), rng.choice(["ja", "né", ""])) for _ in range(rng.randint(1, 6))] for c in range(-20, 80)}
    said |= {c: [("user", "hi"), ("bot", "ho")] for c in range(100, 160)} | {200: [("user", str(i)) for i in range(400)], 300: []}
    rows = [(c, i or None, role or None, text or None, 1) for c, turns in said.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no conversation", 1)], "conv_id long, turn long, role string, text string, depth int")
    every = spark.createDataFrame([(c,) for c in said], "conv_id long")
    got = prefix_tree.prefix_tree(turns, every, block=block).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == merged(said)


def test_a_tree_of_nothing(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_tree.prefix_tree(turns).count() == 0
    alone = prefix_tree.prefix_tree(turns, spark.createDataFrame([(5,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in alone] == [(5, 0, None, 1, 0, 1, 0)]


def test_positions_run_on_across_ranges(spark):
    """One group holds most rows, so several ranges share it."""
    rows = [(1 if i > 50 else i % 7, i, i * 7 % 11) for i in range(2000)]
    got = scan.running(spark.createDataFrame(rows, "g long, o long, v long"), ["g"], ["o"], hashes=["v"]).collect()
    at: Counter = Counter()
    hashed: Counter = Counter()
    expected = set()
    for g, o, v in sorted(rows):
        at[g] += 1
        hashed[g] = (hashed[g] * scan.BASE + v) % 2**64
        expected.add((g, o, (hashed[g] + 2**63) % 2**64 - 2**63, at[g]))
    assert {tuple(r) for r in got} == expected
