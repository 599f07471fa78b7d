"""Find benchmark questions and answers inside training texts.

Every window of consecutive words of the benchmark goes into one Aho-Corasick
automaton.  Documents are normalised, scanned once, and what is found is
mapped back to places in the original text.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallymatch.llm.staging import stage
from tallymatch.llm.textbuf import Words, column_bytes

IN_WORD = np.zeros(256, np.uint8)
IN_WORD[48:58] = IN_WORD[65:91] = IN_WORD[97:123] = IN_WORD[128:] = 1
_NORMAL = bytes((b + 32 if 65 <= b < 91 else b) if inside else 32 for b, inside in enumerate(IN_WORD.tolist()))

SPANS = T.ArrayType(T.StructType().add("at", T.LongType()).add("until", T.LongType()))


def normal_words(text: bytes) -> list[bytes]:
    """Words of ASCII letters, digits and any other characters; A-Z become a-z."""
    return text.translate(_NORMAL).split()


def phrases(benchmark: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """Each different window of the benchmark's words, with its length and items."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple[str | None, bytes, int]] = []
            for item, text in zip(batch["item"].to_pylist(), batch["text"].to_pylist(), strict=True):
                words = normal_words((text or "").encode())
                size = min(window, len(words))
                rows += [(item, b" ".join(words[i : i + size]), size) for i in range(len(words) - size + 1) if size]
            yield pa.RecordBatch.from_pylist(
                [{"item": i, "phrase": p, "size": n} for i, p, n in rows],
                pa.schema([("item", pa.string()), ("phrase", pa.binary()), ("size", pa.int32())]),
            )

    items = benchmark.select(F.col(id_col).cast("string").alias("item"), F.col(text_col).alias("text"))
    return items.mapInArrow(cut, "item string, phrase binary, size int").groupBy("phrase", "size").agg(F.collect_set("item").alias("items"))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
    automaton_bytes: int = 8_000_000,
) -> DataFrame:
    """Mark what documents share with benchmark items.

    A window is ``window`` consecutive words of an item; an item with fewer
    words, but not none, is one window.  Returns ``row`` (a struct of the
    input's columns), ``n_words``, ``n_hit`` (words inside any window found),
    ``items`` (ids, as sorted strings, of the items whose windows occur) and
    ``spans`` (byte ranges of the hit words in the text's UTF-8).  A null text
    has no words; a window whose item has a null id is hit, but listed under
    no id.  An empty benchmark hits nothing.

    The phrases of one automaton add up to ``automaton_bytes`` at most.  A
    larger benchmark is split, and the documents are scanned once for each part.
    """
    found = stage(phrases(benchmark, item_id_col, item_text_col, window), "phrases")
    total = found.agg(F.sum(F.length("phrase") + 2)).first()[0] or 0
    parts = -(-total // (automaton_bytes // 2)) if total > automaton_bytes else 1
    marked = docs.select(
        F.struct("*").alias("row"),
        F.col(text_col).alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.lit(0).cast("long").alias("n_hit"),
        F.array().cast("array<string>").alias("items"),
        F.array().cast(SPANS).alias("spans"),
    )
    for part in range(parts):
        own = found.where(F.pmod(F.xxhash64("phrase"), F.lit(parts)) == part).collect()
        if part:
            marked = stage(marked, "marked")
        marked = _scan(marked, [(r["phrase"].decode("latin-1"), r["size"], r["items"]) for r in own])
    return marked.drop("text")


def _scan(marked: DataFrame, wanted: list[tuple[str, int, list[str]]]) -> DataFrame:
    shared = marked.sparkSession.sparkContext.broadcast(wanted)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        for i, (phrase, _, _) in enumerate(shared.value):
            automaton.add_word(f" {phrase} ", i)
        if len(automaton):
            automaton.make_automaton()
        for batch in batches:
            data, offsets = column_bytes(batch["text"])
            counts, hit = [], []
            items, spans = batch["items"].to_pylist(), batch["spans"].to_pylist()
            for i in range(batch.num_rows):
                raw = data[offsets[i] : offsets[i + 1]]
                words = normal_words(raw.tobytes())
                counts.append(len(words))
                joined = b" ".join([b"", *words, b""])
                ends = list(automaton.iter(joined.decode("latin-1"))) if len(automaton) and words else []
                if ends:
                    items[i], spans[i] = _mapped(raw, joined, ends, shared.value, items[i], spans[i])
                hit.append(_covered(raw, spans[i]) if spans[i] else 0)
            arrays = [batch["row"], batch["text"], pa.array(counts, pa.int64()), pa.array(hit, pa.int64())]
            span = pa.struct([("at", pa.int64()), ("until", pa.int64())])
            arrays += [pa.array(items, pa.list_(pa.string())), pa.array(spans, pa.list_(span))]
            yield pa.RecordBatch.from_arrays(arrays, names=["row", "text", "n_words", "n_hit", "items", "spans"])

    return marked.mapInArrow(scan, marked.schema)


def _mapped(raw: np.ndarray, joined: bytes, ends: list, wanted: list, items: list, spans: list) -> tuple[list[str], list[dict]]:
    """Add what the automaton found: items, and byte ranges in the original text."""
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    last = np.searchsorted(gaps, [end for end, _ in ends])  # words up to the match's end
    words = Words(raw, np.array([0, len(raw)]), IN_WORD)
    hit = np.zeros(len(words) + 1, np.int64)
    np.add.at(hit, last - [wanted[i][1] for _, i in ends], 1)
    np.add.at(hit, last, -1)
    inside = np.cumsum(hit[:-1]) > 0
    for span in spans:
        inside |= (words.starts >= span["at"]) & (words.ends <= span["until"])
    edges = np.flatnonzero(np.diff(np.concatenate([[0], inside.astype(np.int8), [0]])))
    found = {item for _, i in ends for item in wanted[i][2]}
    places = [{"at": int(words.starts[a]), "until": int(words.ends[b - 1])} for a, b in edges.reshape(-1, 2)]
    return sorted(found | set(items)), places


def _covered(raw: np.ndarray, spans: list[dict]) -> int:
    return sum(len(normal_words(raw[s["at"] : s["until"]].tobytes())) for s in spans)


def without_leaks(marked: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that :func:`find_leaks` marked, with the words it hit cut out of their texts."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            for i, spans in enumerate(batch["spans"].to_pylist()):
                if spans:
                    raw = texts[i].encode()
                    edges = [0, *(x for s in spans for x in (s["at"], s["until"])), len(raw)]
                    texts[i] = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)).decode()
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(texts, pa.string())], names=["row", "text"])

    rows = marked.select("row", F.col("row")[text_col].alias("text"), "spans")
    done = rows.mapInArrow(cut, T.StructType([marked.schema["row"], T.StructField("text", T.StringType())]))
    fields = marked.schema["row"].dataType.names
    return done.select(*(F.col("text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in fields))
