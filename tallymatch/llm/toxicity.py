"""Score texts for toxicity with a weighted lexicon learned from labels.

Texts are folded first: look-alike letters and digits that stand for letters
become plain letters.  One Aho-Corasick automaton then finds all words and
word stems of the lexicon, and the phrases in which they are harmless.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallymatch.llm.minhash import shingle_sets
from tallymatch.llm.staging import stage
from tallymatch.llm.textbuf import blocks

# Cyrillic and Greek letters that look like Latin ones.
LOOKALIKES = dict(zip("абвеікмнорстухѕјԁһӏαεικνορτυχ", "abbeikmhopctyxsjdhiaeikvoptux", strict=True))
# Digits and signs written in place of letters; 1, i and l can't be told apart and share one.
SUBSTITUTES = {"0": "o", "1": "i", "l": "i", "|": "i", "3": "e", "4": "a", "@": "a", "5": "s", "$": "s", "7": "t", "8": "b"}
INVISIBLE = "­​‌‍⁠﻿"

STEM_SIZES = range(4, 11)
STEM_WORDS = 5  # different words that a stem must begin
FLUSH = 1_000_000


def _folding() -> dict[int, str | None]:
    table: dict[int, str | None] = {ord(c): None for c in INVISIBLE}
    for code in [*range(128), *range(160, 192), *range(0x2010, 0x2060), *range(0x3000, 0x3004)]:
        if not chr(code).isalnum():
            table.setdefault(code, " ")
    table.update({ord(c): t for c, t in SUBSTITUTES.items()})
    table.update({ord(c): SUBSTITUTES.get(t, t) for c, t in LOOKALIKES.items()})
    for code in range(0xFF01, 0xFF5F):  # full-width forms of ASCII
        plain = chr(code - 0xFEE0).lower()
        table[code] = table.get(ord(plain), plain)
    return table


FOLDING = _folding()


def fold(text: str) -> str:
    """Lower-case words in plain letters, parted by spaces, with a space at either end."""
    return f" {text.lower().translate(FOLDING)} "


@dataclass
class Lexicon:
    """Weights of folded words (`` word ``) and stems (`` stem``), harmless phrases, and the score's fit."""

    weights: dict[str, float] = field(default_factory=dict)
    exceptions: frozenset[str] = frozenset()
    fit: tuple[float, float, float] = (-30.0, 0.0, 0.0)


def automaton(weights: dict[str, float], exceptions: Iterable[str] = ()) -> ahocorasick.Automaton | None:
    """An automaton over words, stems and harmless phrases, or None if there are none."""
    found = ahocorasick.Automaton()
    for entry, weight in weights.items():
        found.add_word(entry, (len(entry), weight))
    for phrase in exceptions:
        found.add_word(phrase, (len(phrase), None))
    if not len(found):
        return None
    found.make_automaton()
    return found


def hits(entries: ahocorasick.Automaton, folded: str) -> dict[int, float]:
    """Weight of each word that the lexicon knows, by its place; the longest entry counts."""
    best: dict[int, tuple[int, float]] = {}
    harmless: set[int] = set()
    for end, (size, weight) in entries.iter(folded):
        start = end - size + 1
        if weight is None:
            at = start
            while 0 <= at < end:
                harmless.add(at)
                at = folded.find(" ", at + 1, end)
        elif size > best.get(start, (0, 0.0))[0]:
            best[start] = (size, weight)
    return {start: weight for start, (_, weight) in best.items() if start not in harmless}


def _features(total: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A constant, the log of the total weight, and the log of the length where there is weight."""
    return np.column_stack([np.ones(len(total)), np.log1p(total), np.where(total > 0, np.log1p(size), 0.0)])


def _fitted(total: np.ndarray, size: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression of the labels; it settles how strongly length dilutes the weight, if at all."""
    if not len(toxic):
        return Lexicon().fit
    every = _features(total, size)
    fit = _regression(every, toxic)
    return (*fit,) if fit[2] <= 0 else (*_regression(every[:, :2], toxic), 0.0)


def _regression(x: np.ndarray, toxic: np.ndarray) -> list[float]:
    beta, ridge = np.zeros(x.shape[1]), np.diag([0.01, 0.1, 0.1][: x.shape[1]])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (toxic - p) - ridge @ beta)
        beta = beta + step * min(1.0, 4 / max(np.abs(step).max(), 1e-9))
    return beta.tolist()


def labelled(docs: DataFrame, labels: DataFrame, label: str, id_col: str, text_col: str, most_labels: int) -> DataFrame:
    """``toxic`` and ``text`` of the labelled documents, written out for several passes.

    Copies of one toxic text would make all of its words look telling.  Texts
    with one label whose least shingle hashes agree, as those of near copies
    mostly do, count once.
    """
    known = labels.select(F.xxhash64(id_col).alias("id"), F.expr(label).cast("boolean").alias("toxic"))
    known = known.where(F.col("toxic").isNotNull() & labels[id_col].isNotNull()).orderBy("id", "toxic").limit(most_labels).toPandas()
    known = known.drop_duplicates("id")
    sent = docs.sparkSession.sparkContext.broadcast((known["id"].to_numpy(np.int64), known["toxic"].to_numpy(bool)))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, toxic = sent.value
        for batch in batches:
            ids = batch["id"].to_numpy()
            place = np.searchsorted(names, ids)
            rows = np.flatnonzero(np.append(names, 0)[place] == ids) if len(names) else np.zeros(0, int)
            rows = rows[place[rows] < len(names)]
            texts = batch["text"].take(pa.array(rows))
            least = np.zeros(len(rows), np.uint64)
            for row, data, offsets in blocks(texts):
                hashes, first = shingle_sets(data, offsets, 5)
                some = np.diff(first) > 0
                if some.any():
                    least[row : row + len(some)][some] = np.minimum.reduceat(hashes, first[:-1][some])
            yield pa.RecordBatch.from_arrays([pa.array(toxic[place[rows]]), pa.array(least.view(np.int64)), texts], names=["toxic", "least", "text"])

    texts = docs.where(F.col(id_col).isNotNull()).select(F.xxhash64(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    picked = texts.mapInArrow(pick, "toxic boolean, least long, text string")
    return stage(picked.groupBy("toxic", "least").agg(F.min("text").alias("text")).select("toxic", "text"), "labelled")


def _counted(texts: DataFrame, terms) -> DataFrame:
    """Toxic and other documents with each term; ``terms`` gives the different terms of a folded text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, Counter] = (Counter(), Counter())

        def flush() -> pa.RecordBatch:
            every = list({*seen[0], *seen[1]})
            columns = [pa.array(every, pa.string()), *(pa.array([c[t] for t in every], pa.int64()) for c in seen)]
            for c in seen:
                c.clear()
            return pa.RecordBatch.from_arrays(columns, names=["term", "other", "toxic"])

        for batch in batches:
            for toxic, text in zip(batch["toxic"].to_pylist(), batch["text"].to_pylist(), strict=True):
                seen[toxic].update(terms(fold(text)))
                if len(seen[0]) + len(seen[1]) > FLUSH:
                    yield flush()
        yield flush()

    counted = texts.mapInArrow(count, "term string, other long, toxic long")
    return counted.groupBy("term").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic"))


def learn_weights(texts: DataFrame, most_entries: int) -> dict[str, float]:
    """Words and stems that toxic texts hold clearly more often than chance explains."""
    sizes = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return {}
    share = sizes[True] / (sizes[True] + sizes[False])
    words = stage(_counted(texts, lambda folded: set(folded.split())), "words")
    stems = words.select(F.explode(F.sequence(F.lit(min(STEM_SIZES)), F.lit(max(STEM_SIZES)))).alias("size"), "*").where("length(term) >= size")
    stems = stems.groupBy(F.concat(F.lit(" "), F.substring("term", F.lit(1), F.col("size"))).alias("entry")).agg(
        F.sum("other").alias("other"), F.sum("toxic").alias("toxic"), F.count_if(F.col("toxic") > 0).alias("words")
    )
    whole = words.select(F.concat(F.lit(" "), "term", F.lit(" ")).alias("entry"), "other", "toxic", F.lit(STEM_WORDS).alias("words"))
    both = F.col("toxic") + F.col("other")
    gain = F.col("toxic") * F.log(F.col("toxic") / (both * share)) + F.when(F.col("other") > 0, F.col("other") * F.log(F.col("other") / (both * (1 - share)))).otherwise(0)
    tested = whole.union(stems).where((F.col("toxic") > 1) & (F.col("words") >= STEM_WORDS)).withColumn("gain", gain)
    least = float(np.log(max(words.where("toxic > 1").count(), 1))) + 2
    clear = tested.where((F.col("gain") > least) & (F.col("toxic") > 0.5 * both)).orderBy(F.desc("gain"), "entry").limit(most_entries)
    rows = {r["entry"]: r for r in clear.collect()}
    explained: dict[str, int] = {}  # the most toxic uses among longer stems, by stem
    for entry, r in rows.items():
        if not entry.endswith(" "):
            for size in range(min(STEM_SIZES) + 1, len(entry)):
                explained[entry[:size]] = max(explained.get(entry[:size], 0), r["toxic"])
    odds = share / (1 - share)
    return {
        e: float(np.log((r["toxic"] + 0.5) / (r["other"] * odds + 0.5)))
        for e, r in rows.items()
        if e.endswith(" ") or explained.get(e, 0) < 0.95 * r["toxic"]
    }


def learn_exceptions(texts: DataFrame, weights: dict[str, float], least: int = 5, most: int = 10_000) -> frozenset[str]:
    """Pairs of neighbouring words, one in the lexicon, that at least ``least`` texts hold and hardly a toxic one."""
    if not weights:
        return frozenset()
    sent = texts.sparkSession.sparkContext.broadcast(weights)
    built: list = []

    def phrases(folded: str) -> set[str]:
        if not built:
            built.append(automaton(sent.value))
        found = set()
        for start in hits(built[0], folded):
            before = folded[max(0, start - 100) : start].split()[-1:]
            word, *after = folded[start : start + 200].split()[:2]
            found |= {f" {a} {b} " for a, b in zip([*before, word], [word, *after], strict=False)}
        return found

    counts = _counted(texts, phrases).where(F.col("other") >= F.greatest(F.lit(least), 10 * F.col("toxic")))
    return frozenset(r["term"] for r in counts.orderBy(F.desc("other"), "term").limit(most).collect())


def weigh(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``texts`` with ``total``, the weight of its column ``text``, and ``size``, its characters; without ``text``."""
    sent = texts.sparkSession.sparkContext.broadcast((lexicon.weights, lexicon.exceptions))
    others = [c for c in texts.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = automaton(*sent.value)
        for batch in batches:
            folded = ((t, fold(t)) for t in (x or "" for x in batch["text"].to_pylist()))
            found = [(sum(hits(entries, f).values()) if entries else 0.0, len(t)) for t, f in folded]
            total, size = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in others), pa.array(total, pa.float64()), pa.array(size, pa.int64())], names=[*others, "total", "size"])

    schema = T.StructType([texts.schema[c] for c in others]).add("total", T.DoubleType()).add("size", T.LongType())
    return texts.mapInArrow(run, schema)


def learn(
    docs: DataFrame, labels: DataFrame, label: str = "toxic = 1", id_col: str = "doc_id", text_col: str = "text",
    exceptions: Sequence[str] = (), most_labels: int = 200_000, most_entries: int = 20_000,
) -> Lexicon:
    """Learn a lexicon from labelled documents.

    ``labels`` has ``id_col``, and ``label`` is an SQL condition on it.  The
    lexicon is fitted on ``most_labels`` labels at most, chosen by a hash of
    the id, and keeps the ``most_entries`` clearest entries.  ``exceptions``
    are phrases in which a word of the lexicon is harmless, beside those
    learned.  Labels with null ids or conditions are ignored; of several for
    one id one counts.  Without labels of both kinds the lexicon is empty.
    """
    texts = labelled(docs, labels, label, id_col, text_col, most_labels)
    weights = learn_weights(texts, most_entries)
    phrases = frozenset(f" {' '.join(fold(p).split())} " for p in exceptions) | learn_exceptions(texts, weights)
    known = Lexicon(weights, phrases)
    seen = weigh(texts, known).toPandas()
    known.fit = _fitted(seen["total"].to_numpy(float), seen["size"].to_numpy(float), seen["toxic"].to_numpy(float))
    return known


def score(docs: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """Rate every text: ``row`` (a struct of the input's columns), ``total`` and ``score`` from 0 to 1.

    ``total`` adds up the weights of the words found.  Null and empty texts
    hold none and score lowest; equal texts score the same.
    """
    a, b, c = map(F.lit, lexicon.fit)
    weighed = weigh(docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text")), lexicon)
    x = a + b * F.log1p("total") + F.when(F.col("total") > 0, c * F.log1p("size")).otherwise(0.0)
    return weighed.select("row", "total", (1 / (1 + F.exp(-F.greatest(F.least(x, F.lit(30.0)), F.lit(-30.0))))).alias("score"))
