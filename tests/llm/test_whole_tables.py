"""Jobs over whole tables, on rows made up for the tests: scores counted by hand, and every stage of the preparation."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import pytest

from tallymatch.llm import corpus

WORD = re.compile(r"[^ \t-\r]+")


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdefgé") for _ in range(rng.randint(2, 6))) for _ in range(words))


def write(spark, folder: str, **tables) -> None:
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m.group().lower(), text)


def test_word_scores_equal_a_plain_count(spark, scratch):
    rng = random.Random(4)
    vocabulary = prose(rng, 40).split(" ")
    rows = [(i, " ".join(rng.choice(vocabulary) for _ in range(rng.randint(1, 60))).capitalize()) for i in range(40)]
    rows += [(50, None), (51, ""), (52, "É é\tA\na"), (53, "never-seen-" * 500), (54, "same"), (55, "same")]
    write(spark, scratch, documents=(rows, "doc_id long, text string"))

    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i, _ in rows}
    assert any(held_out.values())
    tokens = {i: [*WORD.findall(lower(t or "")), None] for i, t in rows}  # None ends a text
    seen = Counter(t for i, ts in tokens.items() if not held_out[i] for t in ts)
    total = sum(seen.values())
    got = {r.doc_id: r for r in corpus.language_scores(spark, scratch).collect()}
    assert got.keys() == tokens.keys()
    for i, ts in tokens.items():
        row = got[i]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (held_out[i], len(ts), sum(t in seen for t in ts), total)
        assert row.base_score == pytest.approx(sum(math.log10((seen[t] + 1) / (total + len(seen) + 1)) for t in ts))
        assert row.score < 0


def test_every_stage_takes_what_the_one_before_left(spark, scratch):
    import corpus_pipeline

    rng = random.Random(8)
    question = prose(rng, 14)
    passage = prose(rng, 60)
    rows = [(i, prose(rng, 120)) for i in range(30)]
    near = rows[3][1].split(" ")
    near[5] = "changed"
    rows += [(40, rows[2][1]), (41, " ".join(near)), (42, f"{prose(rng, 50)} {question} {prose(rng, 50)}")]
    rows += [(43, f"{prose(rng, 50)} {passage}"), (44, f"{passage} {prose(rng, 50)}"), (45, None), (46, ""), (47, "日本 short")]
    documents = [(i, t, "en", "web", len(t or "")) for i, t in rows]
    write(
        spark, scratch,
        documents=(documents, "doc_id long, text string, lang string, source string, n_chars long"),
        benchmark=([("q1", question), (None, None)], "item_id string, text string"),
        labels=([(i, 1, 0) for i in range(10)] + [(None, 1, None)], "doc_id long, quality int, toxic int"),
    )
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    left = {}
    for name, function in corpus_pipeline.STAGES[:-1]:
        docs = function(spark, docs, scratch)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left[name] = {r.doc_id: r.text for r in docs.collect()}

    everything = dict(rows)
    assert left["quality classifier"] == everything  # no label speaks against any
    assert left["near-duplicates"] == {i: t for i, t in everything.items() if i not in (40, 41)}
    cut = left["repeated strings"]
    assert passage in cut[43] and passage not in cut[44]
    assert all(cut[i] == everything[i] for i in cut if i not in (44, 45)) and not cut[45]
    clean = left["benchmark passages"]
    assert question in cut[42] and question not in clean[42]
    assert all(clean[i] == cut[i] for i in clean if i != 42)


def test_the_whole_preparation_restores_every_text(spark, scratch):
    import corpus_pipeline

    assert os.environ["TOKENIZER_DIR"]
    rng = random.Random(9)
    rows = [(i, prose(rng, 60), i) for i in range(12)] + [(20, None, None), (21, "", 0)]
    write(
        spark, scratch,
        documents=(rows, "doc_id long, text string, n_chars long"),
        benchmark=([], "item_id string, text string"),
        labels=([], "doc_id long, quality int, toxic int"),
    )
    got = {r.doc_id: (r.n_tokens > 0, r.restored) for r in corpus_pipeline.run(spark, scratch).collect()}
    assert got == {i: (bool(t), True) for i, t, _ in rows}
