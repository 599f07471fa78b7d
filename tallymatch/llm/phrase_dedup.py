"""Remove passages of many words that recur anywhere in the corpus, the first one included.

Passages that may recur are brought together in shards.  Each shard confirms
which windows of words really recur, compiles them into one Aho-Corasick
automaton over words, and runs the passages of all documents through it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tallymatch.llm.repeats import gathered, merged, repeated_spans, word_symbols
from tallymatch.llm.staging import identified
from tallymatch.llm.textbuf import column_bytes


def recurring_windows(group: pa.RecordBatch, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every occurrence, in the excerpts, of a window of words that occurs at least twice."""
    letters: dict[bytes, str] = {}  # one character for each different word
    coded = ["".join([letters.setdefault(w, chr(len(letters) + 1)) for w in x.split(b" ")]) for x in group["excerpt"].to_pylist()]
    seen: Counter[str] = Counter()
    for text, copied in zip(coded, group["copied"].to_pylist(), strict=True):
        for i in range(len(text) - window + 1):
            seen[text[i : i + window]] += 1 + copied
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for phrase, times in seen.items():
        if times > 1:
            automaton.add_word(phrase)
    hits: list[tuple[int, int]] = []
    if len(automaton):
        automaton.make_automaton()
        hits = [(i, end + 1) for i, text in enumerate(coded) for end, _ in automaton.iter(text)]
    index, until = np.array(hits, np.int64).reshape(-1, 2).T
    return index, until - window, until


def remove_phrases(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35) -> DataFrame:
    """Cut every word covered by a sequence of ``window`` words that recurs.

    Words stand between ASCII white space and are compared unchanged; a
    sequence recurs if it starts anywhere else, in the same text or another.
    Returns ``row`` (a struct of the input's columns), ``kept`` (the remaining
    words joined by one space), ``n_words`` and ``n_removed``.  A null text
    has no words.  Rows equal in id and text are one document.  An empty table
    gives an empty result.
    """
    if not 32 <= window <= 63:
        raise ValueError("window must be 32 to 63 words")
    rows, unique = identified(docs, id_col, text_col)

    def ranges(text: np.ndarray, at: np.ndarray, until: np.ndarray) -> list[bytes]:
        words = text.tobytes().split()
        return [b" ".join(words[a:b]) for a, b in zip(at.tolist(), until.tolist(), strict=True)]

    spans = repeated_spans(unique, word_symbols, ranges, lambda group: recurring_windows(group, window), window, 8, keep_first=False)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = column_bytes(batch["text"])
            kept, counts, removed = [], [], []
            for i, spans in enumerate(batch["spans"]):
                words = data[offsets[i] : offsets[i + 1]].tobytes().split()
                counts.append(len(words))
                for low, high in reversed(merged(spans)):
                    del words[low:high]
                kept.append(b" ".join(words))
                removed.append(counts[-1] - len(words))
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(kept, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                names=["row", "kept", "n_words", "n_removed"],
            )

    joined = gathered(rows, spans)
    schema = T.StructType([joined.schema["row"], T.StructField("kept", T.StringType())])
    return joined.mapInArrow(cut, schema.add("n_words", T.LongType()).add("n_removed", T.LongType()))
