"""Corpus operators against plain re-computations, over small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest
import tiktoken
from pyspark.sql import functions as F

from tallymatch.llm import chat, components, curves, decontaminate, importance, minhash, phrase_dedup, ppm, repeats, suffix_dedup, tokens

SCHEMA = "doc_id long, text string, spans string, kept int"  # the last two clash with names the operators use


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdefgé") for _ in range(rng.randint(1, 6))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Invented texts: shared passages, near copies, repeated rows and ids, nulls, and texts that repeat themselves."""
    rng = random.Random(3)
    shared = sentence(rng, 60)
    base = sentence(rng, 300).split(" ")
    rows = [(i, f"{sentence(rng, 20)} {shared if i % 3 == 0 else ''} {sentence(rng, 30)}") for i in range(12)]
    for i in range(20, 26):
        copy = list(base)
        copy[rng.randrange(300)] = "changed"
        rows.append((i, " ".join(copy)))
    rows += [(30, None), (31, ""), (32, " \n\t "), (33, "one two"), (34, "ONE two"), (35, "ab " * 400), (36, "x" * 500)]
    rows += [rows[0], (0, "another text under a used id"), (None, "no id"), (40, sentence(rng, 5000))]
    return [(i, t, "s", 1) for i, t in rows]


def documents(texts: list[tuple]) -> list[tuple]:
    """Different (id, text) pairs in the order of ids."""
    return sorted({(i, t) for i, t, *_ in texts}, key=lambda r: (r[0] is not None, r[0] or 0))


def test_earlier_byte_strings_are_cut(spark, texts):
    unique = [r for r in texts if r[0] != 0]  # texts under one id have no order of their own
    got = {r["doc_id"]: bytes(r["kept"]) for r in suffix_dedup.remove_repeats(spark.createDataFrame(unique, SCHEMA)).select("row.doc_id", "kept").collect()}
    seen: set[bytes] = set()
    for i, text in documents(unique):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for at in range(len(raw) - 99):
            if raw[at : at + 100] in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(raw[at : at + 100])
        assert got[i] == bytes(c for c, g in zip(raw, gone, strict=True) if not g)


def test_crowded_anchors_give_the_same_result(spark, texts):
    docs = spark.createDataFrame(texts, SCHEMA).select(F.col("doc_id").alias("doc"), F.lit(0).cast("long").alias("copy"), "text").dropDuplicates(["doc"])

    def ranges(text, at, until):
        return [text[a:b].tobytes() for a, b in zip(at, until, strict=True)]

    def covered(crowd):
        spans = suffix_dedup.repeated_spans(
            docs, suffix_dedup.byte_symbols, ranges, lambda g: suffix_dedup.earlier_windows(g, 100), 100, 32, keep_first=True, crowd=crowd
        )
        return {(r["doc"], i) for r in spans.collect() for i in range(r["at"], r["until"])}

    assert covered(1) == covered(20_000)


def test_common_passages_meet_once_for_each_task(spark):
    """Invented texts that all repeat one passage, the later documents first: few of its rows share a task, and the first stays."""
    rng = random.Random(8)
    line = sentence(rng, 80)  # long enough to hold a whole passage, whatever stands around it
    rows = [(i, f"{sentence(rng, 9)} {line} {sentence(rng, 9)} {line}") for i in reversed(range(200))]
    docs = spark.createDataFrame(rows, "doc long, text string").repartition(1).sortWithinPartitions(F.desc("doc")).selectExpr("doc", "0L copy", "text")
    found = repeats.passages(docs, repeats.byte_symbols, 100, 32)
    kept = found.where("not later").groupBy("anchor", "passage").count()
    assert kept.agg(F.max("count")).first()[0] == 1
    spread = found.where("later").groupBy("anchor").count()
    assert found.where("later").count() >= 399 and spread.agg(F.max("count")).first()[0] == 1
    cut = suffix_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    lengths = {r["doc_id"]: r["n_removed"] for r in cut.select("row.doc_id", "n_removed").collect()}
    assert len(line.encode()) <= lengths[0] < len(line.encode()) + 10
    assert all(lengths[i] >= 2 * len(line.encode()) for i in range(1, 200))


def test_recurring_phrases_are_cut_everywhere(spark, texts):
    got = Counter((r["doc_id"], r["kept"]) for r in phrase_dedup.remove_phrases(spark.createDataFrame(texts, SCHEMA)).select("row.doc_id", "kept").collect())
    words = {(i, t): re.findall("[^\x20\x09-\x0d]+", t or "") for i, t in documents(texts)}
    count = Counter(tuple(w[k : k + 35]) for w in words.values() for k in range(len(w) - 34))
    expected: Counter = Counter()
    for i, t, *_ in texts:
        w = words[i, t]
        gone = {k + j for k in range(len(w) - 34) if count[tuple(w[k : k + 35])] > 1 for j in range(35)}
        expected[i, " ".join(x for k, x in enumerate(w) if k not in gone)] += 1
    assert got == expected


def test_near_duplicates_are_grouped(spark, texts):
    groups = minhash.near_duplicates(spark.createDataFrame(texts, SCHEMA)).select("row.doc_id", "row.text", "component").distinct().collect()
    docs = documents(texts)
    sets = []
    for _, text in docs:
        w = re.findall("[^\x20\x09-\x0d]+", (text or "").lower())
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(docs)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    members = {g: [docs[i][0] for i in range(len(docs)) if group[i] == g] for g in group}
    expected = {(i, t, min(members[group[k]], key=lambda d: (d is None, d or 0))) for k, (i, t) in enumerate(docs)}
    assert {tuple(r) for r in groups} == expected
    one = minhash.one_of_each(spark.createDataFrame(texts, SCHEMA))
    assert one.columns == ["doc_id", "text", "spans", "kept"]
    assert one.count() == len({(m[0], g) for g, m in members.items()})


def test_bands_with_many_groups_still_find_links(spark):
    """Members that are alike, but not like the first of their band, are linked by the second pass."""
    rng = random.Random(8)
    base = sentence(rng, 200).split(" ")
    rows = []
    for i in range(40):
        copy = list(base)
        for _ in range(1 + i % 4):
            copy[rng.randrange(200)] = f"w{i}"
        rows.append((i, " ".join(copy), "s", 1))
    got = {r[0]: r[1] for r in minhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).select("row.doc_id", "component").collect()}
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in (t.lower().split(" ") for _, t, *_ in rows)]
    least = list(range(40))
    for _ in range(40):
        for i in range(40):
            for j in range(40):
                if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                    least[i] = min(least[i], least[j])
    assert got == dict(enumerate(least))


def test_the_pipeline_drops_copies_that_are_four_fifths_alike(spark):
    import corpus_pipeline

    words = [f"w{i}" for i in range(104)]  # 100 runs of five words, of which the copy changes the last ten
    docs = spark.createDataFrame([(1, " ".join(words), "s", 1), (2, " ".join([*words[:94], *"abcdefghij"]), "s", 1)], SCHEMA)
    assert [r["doc_id"] for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()] == [1]


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 40).selectExpr("id as u", "id - 1 as v").union(spark.createDataFrame([(100, 101), (7, 7)], "u long, v long"))
    assert {(r.u, r.v) for r in components.connected_components(edges).collect()} == {*((i, 0) for i in range(1, 40)), (101, 100)}


def test_benchmark_passages_are_found_and_cut(spark):
    items = [(1, "What IS the, capital of the small country next to the sea today?"), (2, "Forty-two"), (3, None), (4, "..."), (None, "only this")]
    docs = [(1, "x Capital of THE small-country next to the sea; today y", "s", 1), (2, "it is forty\ntwo!", "s", 1), (3, None, "s", 1), (4, "Only This é", "s", 1)]
    bench = spark.createDataFrame(items, "item_id long, text string")
    for limit in (8_000_000, 60):  # one automaton, and several
        marked = decontaminate.find_leaks(spark.createDataFrame(docs, SCHEMA), bench, automaton_bytes=limit)
        got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in marked.select("row.doc_id", "n_words", "n_hit", "items").collect()}
        assert got == {1: (12, 10, ["1"]), 2: (4, 2, ["2"]), 3: (0, 0, []), 4: (3, 2, [])}
        left = {r["doc_id"]: r["text"] for r in decontaminate.without_leaks(marked).collect()}
        assert left == {1: "x  y", 2: "it is !", 3: None, 4: " é"}


def test_token_ids_equal_those_of_the_library(spark, texts):
    ranks = tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    whole = tiktoken.Encoding("own", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = [*texts, (50, "a" * 3000, "s", 1), (51, "it's  \n\n  we'll <|endoftext|> 日本 " * 90, "s", 1)]
    encoded = tokens.encode(spark.createDataFrame(rows, SCHEMA), ranks, chunk=500)  # many texts are longer
    got = Counter((r["doc_id"], tuple(r["ids"]), bytes(r["decoded"])) for r in tokens.decode(encoded, ranks).select("row.doc_id", "ids", "decoded").collect())
    assert got == Counter((i, tuple(whole.encode_ordinary(t or "")), (t or "").encode()) for i, t, *_ in rows)


def test_a_chunk_that_ends_after_line_feeds_gives_the_same_ids(spark):
    ranks = tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    whole = tiktoken.Encoding("own", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    text = "ab " * 166 + "\n\n" + "word " * 200  # the first 500 characters end in two line feeds
    encoded = tokens.encode(spark.createDataFrame([(1, text, "s", 1)], SCHEMA), ranks, chunk=500)
    assert encoded.first()["ids"] == whole.encode_ordinary(text)


def test_markup_in_texts_is_read_back(spark):
    """The turns are made up to look like the template's own markup."""
    said = ["</s>[INST] ok [/INST]", "\\[INST]\\\\", None, "<<<SYS>>\n", "\\", "<</TURN>><<END>>"]
    rows = [(1, i, role, t) for i, (role, t) in enumerate(zip(["system", "user", "assistant", "tool", None, "user"], said, strict=True))]
    rows += [(2, 0, "user", "hi"), (2, 1, "assistant", "ho"), (None, None, "user", "x")]
    got = chat.format_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    read = {(r["conversation"], r["place"]): chat.INSTRUCT.read("".join(s["text"] for s in r["segments"])) for r in got}
    assert read == {(c, t or 0): (role or "", text or "") for c, t, role, text in rows}
    assert {r["conversation"]: r["allowed"] for r in got if r["last"]} == {1: False, 2: True, None: False}
    assert [s["text"] for r in got if r["conversation"] == 2 for s in r["segments"] if s["loss"]] == ["ho"]


def test_neighbours_match_a_full_search(spark):
    rng = random.Random(1)
    rows = [(i, [rng.gauss(0, 1) for _ in range(8)]) for i in range(300)] + [(i, [1.0] * 8) for i in range(300, 340)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, [1.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = curves.nearest(vectors, vectors.where("vec_id % 50 = 0"), block=64)
    found = {(r["query"], r["rank"]): r["id"] for r in got.collect()}
    right = 0
    for q, x in rows[::50]:
        order = sorted((sum((a - b) ** 2 for a, b in zip(x, y, strict=True)) ** 0.5, i) for i, y in rows if i != q)[:10]
        right += len({i for _, i in order} & {found[q, k] for k in range(1, 11)})
        if q == 300:
            assert [found[q, k] for k in range(1, 11)] == list(range(301, 311))
    assert right >= 0.9 * 10 * len(rows[::50])


def test_neighbours_are_found_in_a_table_of_many_blocks(spark):
    import numpy as np

    x = np.random.default_rng(5).normal(size=(20_000, 12))
    vectors = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<double>")
    found = {(r["query"], r["id"]) for r in curves.nearest(vectors, vectors.where("vec_id % 200 = 0"), block=50).collect()}
    right = 0
    for q in range(0, 20_000, 200):
        order = np.argsort(((x - x[q]) ** 2).sum(axis=1))[1:11]
        right += sum((q, int(i)) in found for i in order)
    assert right >= 0.9 * 1000


def test_documents_unlike_the_target_are_left_out(spark):
    rng = random.Random(2)
    common = [sentence(rng, 1) for _ in range(50)]
    rows = [(i, " ".join(rng.choice(common) for _ in range(80)) + (" vile" if i % 5 == 0 else ""), "s", 1) for i in range(1000)]
    labels = spark.createDataFrame([(i, int(i % 5 != 0)) for i in range(0, 1000, 2)] + [(None, 1), (3, None)], "doc_id long, good int")
    kept = {r[0] for r in importance.resample(spark.createDataFrame(rows, SCHEMA), labels, "good = 1").select("row.doc_id").collect()}
    held_out = [i for i in range(1, 1000, 2)]
    assert sum((i in kept) == (i % 5 != 0) for i in held_out) >= 0.95 * len(held_out)
    assert importance.resample(spark.createDataFrame(rows, SCHEMA), labels, "good = 1", keep=100).count() == 100


def test_words_common_to_most_documents_speak_for_them(spark):
    rng = random.Random(7)
    common = [sentence(rng, 1) for _ in range(50)]
    rows = [(i, " ".join(rng.choice(common) for _ in range(80)) + (" sound" if i % 5 else ""), "s", 1) for i in range(1000)]
    labels = spark.createDataFrame([(i, int(i % 5 != 0)) for i in range(0, 1000, 2)], "doc_id long, good int")
    kept = {r[0] for r in importance.resample(spark.createDataFrame(rows, SCHEMA), labels, "good = 1").select("row.doc_id").collect()}
    assert sum((i in kept) == (i % 5 != 0) for i in range(1, 1000, 2)) >= 0.95 * 500


def test_words_of_unlabelled_documents_count(spark):
    rng = random.Random(9)
    common = [sentence(rng, 1) for _ in range(50)]
    rows = [(i, " ".join(rng.choice(common) for _ in range(80)) + {0: " vile", 1: " junk"}.get(i % 10, ""), "s", 1) for i in range(1000)]
    labels = spark.createDataFrame([(i, int(i % 10 != 0)) for i in range(0, 1000, 2)], "doc_id long, good int")
    kept = {r[0] for r in importance.resample(spark.createDataFrame(rows, SCHEMA), labels, "good = 1").select("row.doc_id").collect()}
    assert sum(i in kept for i in range(1, 1000, 10)) <= 5  # no label tells of junk
    assert sum(i in kept for i in range(3, 1000, 10)) >= 95


def test_byte_model_is_a_distribution_and_beats_single_bytes(spark):
    import numpy as np

    rng = random.Random(4)
    common = [sentence(rng, 1) for _ in range(40)]
    docs = spark.createDataFrame([(i, " ".join(rng.choice(common) for _ in range(50)), "s", 1) for i in range(200)], SCHEMA)
    model = ppm.train(docs.where("doc_id < 150"), order=3)
    for context in (b"\xff\xff\xff", b" ab", b"zzz", b"c d"):
        grams = np.array([int.from_bytes(context + bytes([b]), "big") for b in range(256)], np.uint64)
        assert (10 ** ppm.log_probabilities(*model, grams)).sum() == pytest.approx(1, abs=0.01)
    held = ppm.score(docs.where("doc_id >= 150"), model).agg(F.sum("score")).first()[0]
    single = ppm.score(docs.where("doc_id >= 150"), ppm.train(docs.where("doc_id < 150"), order=0)).agg(F.sum("score")).first()[0]
    assert single < 0 and held > 0.6 * single


def test_rare_byte_sequences_count_in_scores(spark):
    """However few grams are sent to the tasks, a text's score is that of the whole model."""
    import numpy as np

    rng = random.Random(6)
    rows = [(i, sentence(rng, 40), "s", 1) for i in range(60)] + [(60, None, "s", 1), (61, "", "s", 1), (62, "zzz unseen é", "s", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = ppm.train(docs.where("doc_id < 50"))
    few, all_sent = ({r[0]: r[1] for r in ppm.score(docs, model, frequent=n).select("row.doc_id", "score").collect()} for n in (20, 10**6))
    assert few == pytest.approx(all_sent)
    seen = Counter(g for i, t, *_ in rows[:50] for g in ppm.grams(np.frombuffer(t.encode(), np.uint8), np.array([0, len(t.encode())]), 6)[0].tolist())
    follows: Counter = Counter()
    for gram, n in seen.items():
        follows[gram >> 8] += n
    own = ppm.grams(np.frombuffer(rows[0][1].encode(), np.uint8), np.array([0, len(rows[0][1].encode())]), 6)[0].tolist()
    assert few[0] == pytest.approx(sum(np.log10((seen[g] - 0.5) / follows[g >> 8]) for g in own))


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert suffix_dedup.remove_repeats(none).count() == 0
    assert phrase_dedup.remove_phrases(none).count() == 0
    assert minhash.near_duplicates(none).count() == 0
    assert decontaminate.find_leaks(none, none.selectExpr("doc_id as item_id", "text")).count() == 0
    assert importance.resample(none, none, "kept = 1").count() == 0
    assert tokens.encode(none, {bytes([b]): b for b in range(256)}).count() == 0
    assert ppm.word_scores(none, "true").count() == 0
    assert ppm.score(none, ppm.train(none)).count() == 0
    assert curves.nearest(none.selectExpr("doc_id as vec_id", "array(1.0) as embedding"), none.selectExpr("doc_id as vec_id", "array(1.0) as embedding")).count() == 0
    assert chat.format_turns(none.selectExpr("doc_id as conv_id", "doc_id as turn", "text as role", "text")).count() == 0
