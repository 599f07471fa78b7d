"""Remove long byte strings that already stood earlier in the corpus.

Passages that may recur are brought together by :mod:`~tallymatch.llm.repeats`.
Over each collection of passages a Burrows-Wheeler transform is then built
column by column: every round inserts the next symbol of each passage, from
its end towards its start, and updates the common prefixes of neighbouring
suffixes.  Suffixes that share a whole window are neighbours in the result.
A collection is small, so the transform stays in memory, where each round
reads it from front to end and writes the next one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tallymatch.llm.repeats import byte_symbols, gathered, merged, repeated_spans
from tallymatch.llm.staging import identified
from tallymatch.llm.textbuf import BYTE_CODES, column_bytes, doubled

END = 255  # no byte of UTF-8


def suffix_order(data: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order the suffixes of many short texts by inserting one symbol of each text per round.

    Returns, in suffix order, each suffix's text and length, and the prefix
    (at most 254) that it shares with the suffix before it.  Suffixes shorter
    than ``window`` have text -1.
    """
    count, ends = len(offsets) - 1, offsets[1:]
    lengths = np.diff(offsets)
    symbol = np.where(lengths > 0, data[np.maximum(ends - 1, 0)] if len(data) else END, END).astype(np.uint8)
    transform, shared = symbol, np.zeros(count, np.uint8)
    suffix = np.full(count, -1)  # text and length in one number, once suffixes are long enough
    active, place = np.arange(count), np.arange(count)
    for done in range(1, int(lengths.max(initial=0)) + 1):
        live = lengths[active] >= done
        active, place = active[live], place[live]
        order = np.argsort(transform, kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        to = rank[place]
        symbol = transform[place]
        before, after = order[np.maximum(to - 1, 0)], order[np.minimum(to + 1, len(order) - 1)]
        has_before = (to > 0) & (transform[before] == symbol)
        has_after = (to + 1 < len(order)) & (transform[after] == symbol)
        reach = np.append(shared, np.uint8(0))
        with_before = _least(reach, np.where(has_before, before, place - 1) + 1, place + 1, has_before)
        with_after = _least(reach, place + 1, np.where(has_after, after, place + 1) + 1, has_after)
        new = to + count  # the ends of the texts stand first
        old = np.ones(len(transform) + len(new), bool)
        old[new] = False
        following = np.where(lengths[active] > done, data[np.maximum(ends[active] - done - 1, 0)], END)
        transform = _inserted(transform, old, new, following)
        shared = _inserted(shared, old, new, with_before)
        shared[new[has_after] + 1] = with_after[has_after]
        if done < window - 1:
            suffix = np.full(0, -1)
        elif done == window - 1:
            suffix = np.full(len(old), -1)
        else:
            suffix = _inserted(suffix, old, new, (active << 32) + done)
        place = new
    if len(suffix) < len(transform):
        suffix = np.full(len(transform), -1)
    return suffix >> 32, suffix & 0xFFFFFFFF, shared


def _least(values: np.ndarray, low: np.ndarray, high: np.ndarray, known: np.ndarray) -> np.ndarray:
    """One more than the least value of each range where ``known``, else 0; at most 254."""
    if not len(low):
        return np.zeros(0, np.uint8)
    edges = np.empty(2 * len(low), np.int64)
    edges[::2], edges[1::2] = low, np.minimum(high, len(values) - 1)
    least = np.minimum.reduceat(values, edges)[::2]
    return np.where(known, np.minimum(least, 253) + 1, 0).astype(np.uint8)


def _inserted(values: np.ndarray, old: np.ndarray, new: np.ndarray, added: np.ndarray | int) -> np.ndarray:
    out = np.empty(len(old), values.dtype)
    out[old] = values
    out[new] = added
    return out


def earlier_windows(group: pa.RecordBatch, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of the excerpts that also start in an earlier one, or earlier in the same."""
    data, offsets = column_bytes(group["excerpt"])
    data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
    kept, skipped, data, offsets = _may_repeat(data, offsets, window)
    firsts: dict[bytes, int] = {}
    same = np.array([firsts.setdefault(data[a:b].tobytes(), i) for i, (a, b) in enumerate(pairwise(offsets))], np.int64)
    copies = np.flatnonzero(same != np.arange(len(same)))
    spans = [(kept[copies], skipped[copies], skipped[copies] + np.diff(offsets)[copies])]  # equal excerpts need no second look
    if len(copies):
        chosen = np.flatnonzero(same == np.arange(len(same)))
        data = np.concatenate([data[offsets[i] : offsets[i + 1]] for i in chosen])
        offsets = np.concatenate([[0], np.cumsum(np.diff(offsets)[chosen])])
        kept, skipped = kept[chosen], skipped[chosen]
    text, size, shared = suffix_order(data, offsets, window)
    alike = np.flatnonzero(shared >= window)
    if not len(alike):
        return spans[0]
    rows = np.union1d(alike, alike - 1)
    classes = np.cumsum(shared[rows] < window)
    text, start = text[rows], np.diff(offsets)[text[rows]] - size[rows]
    order = np.lexsort((start, text, classes))
    later = order[1:][classes[order][1:] == classes[order][:-1]]
    text, start = text[later], start[later] + skipped[text[later]]
    spans.append((kept[text], start, start + window))
    return tuple(np.concatenate(x) for x in zip(*spans, strict=True))


def _may_repeat(data: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Drop what shares no window hash: texts kept, bytes skipped in front, remaining bytes and offsets."""
    h, size = BYTE_CODES[data], 1
    while 2 * size <= window:
        h, size = doubled(h, size), 2 * size
    counts = np.diff(offsets) - window + 1
    owner = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    place = offsets[owner] + at
    hashes = h[place] * np.uint64(0xA24BAED4963EE407) + h[place + window - size]
    ordered = np.sort(hashes)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    found = np.searchsorted(twice, hashes)
    again = twice[np.minimum(found, len(twice) - 1)] == hashes if len(twice) else np.zeros(len(hashes), bool)
    owner, at = owner[again], at[again]
    kept, first = np.unique(owner, return_index=True)
    last = np.append(first, len(owner))[1:] - 1
    skipped, until = at[first], at[last] + window
    pieces = [data[offsets[k] + a : offsets[k] + b] for k, a, b in zip(kept, skipped, until, strict=True)]
    lengths = np.concatenate([[0], np.cumsum(until - skipped)]) if len(kept) else np.zeros(1, np.int64)
    return kept, skipped, np.concatenate(pieces) if pieces else data[:0], lengths


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 100, as_text: bool = False) -> DataFrame:
    """Cut every ``window``-byte string that started earlier out of all texts.

    Earlier means under a smaller id, or before in the same text.  Strings
    are judged on the input texts.  Returns ``row`` (a struct of the input's
    columns), ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and
    ``n_spans``.  A null text counts as empty; a null id comes first; rows
    equal in id and text are one document, and texts under one id follow a
    hash of theirs.  An empty table gives an empty result.  With ``as_text``,
    ``kept`` is a string, without the characters that a cut went through.
    """
    if not 33 <= window <= 126:
        raise ValueError("window must be 33 to 126 bytes")
    rows, unique = identified(docs, id_col, text_col)

    def ranges(text: np.ndarray, at: np.ndarray, until: np.ndarray) -> list[bytes]:
        raw = text.tobytes()
        return [raw[a:b] for a, b in zip(at.tolist(), until.tolist(), strict=True)]

    spans = repeated_spans(unique, byte_symbols, ranges, lambda group: earlier_windows(group, window), window, 32, keep_first=True)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = column_bytes(batch["text"])
            kept, removed, runs = [], [], []
            for i, spans in enumerate(batch["spans"]):
                raw, last, parts = data[offsets[i] : offsets[i + 1]].tobytes(), 0, []
                gone = merged(spans)
                for low, high in gone:
                    parts.append(raw[last:low])
                    last = high
                kept.append(b"".join([*parts, raw[last:]]))
                removed.append(len(raw) - len(kept[-1]))
                runs.append(len(gone))
            column = pa.array([x.decode("utf-8", "ignore") for x in kept], pa.string()) if as_text else pa.array(kept, pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch["row"], column, pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
                names=["row", "kept", "n_bytes", "n_removed", "n_spans"],
            )

    joined = gathered(rows, spans)
    long = T.LongType()
    schema = T.StructType([joined.schema["row"], T.StructField("kept", T.StringType() if as_text else T.BinaryType())])
    for name in ("n_bytes", "n_removed", "n_spans"):
        schema = schema.add(name, long)
    return joined.mapInArrow(cut, schema)
