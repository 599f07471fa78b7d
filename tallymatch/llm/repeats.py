"""Find passages that may occur twice, without comparing every pair of texts.

A *window* is a fixed number of consecutive symbols (bytes or words).  Its
*anchor* is the least hash of the short runs inside it, so equal windows have
equal anchors wherever they stand.  Consecutive windows with one anchor form a
*passage*.  A window can only recur if its anchor does; passages with one
anchor are therefore brought together, equal ones are recognised by hash, and
only the first of each kind goes on to a comparison of the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymatch.llm.staging import dealt, same_document, stage
from tallymatch.llm.textbuf import BLOCK_BYTES, BYTE_CODES, Words, blocks, column_bytes, doubled, mixed, sliding_min

PASSAGES = "anchor long, passage long, doc long, copy long, at int, starts int, later boolean, followed boolean"
FOUND = "anchor long, doc long, copy long, at int, starts int, first boolean, copied boolean, compare boolean"
EXCERPTS = "anchor long, doc long, copy long, at int, starts int, copied boolean, excerpt binary"
SPANS = "doc long, copy long, at int, until int"
TOGETHER = 1 << 18  # passages among which equal ones are found before the shuffle


def passages_of(symbols: np.ndarray, first: np.ndarray, window: int, run: int) -> tuple[np.ndarray, ...]:
    """Passages of texts laid end to end: anchor, passage hash, first window's start, number of starts.

    ``first`` holds the texts' first symbols and the total; ``run`` is the
    length, a power of two, of the runs that anchors are chosen from.
    """
    none = np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    if len(symbols) < window:
        return none
    h, size = symbols, 1
    while size < run:
        h, size = doubled(h, size), size * 2
    width = window - run + 1
    ranks = mixed(h) | np.uint64(1)
    least = sliding_min(ranks, width)
    passed = ranks[: len(least)] == least  # the next window no longer holds this anchor
    while 2 * size <= window:
        h, size = doubled(h, size), size * 2
    for end in first[1:]:  # windows that reach into the next text
        least[max(0, end - window + 1) : end] = 0
    turns = np.flatnonzero((least[1:] != least[:-1]) | passed[:-1]) + 1
    start = np.concatenate([[0], turns])
    count = np.diff(np.concatenate([start, [len(least)]]))
    keep = least[start] != 0
    start, count = start[keep], count[keep]
    # Enough evenly spaced pieces to leave no gap in the longest passage.
    pieces = max(3, -(-(2 * window - run) // size))
    reach, whole = count - 1 + window - size, np.zeros(len(start), np.uint64)
    for i in range(pieces):
        whole = whole * np.uint64(0xA24BAED4963EE407) + h[start + reach * i // (pieces - 1)]
    return least[start], mixed(whole + count.astype(np.uint64)), start, count


def byte_symbols(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each byte is a symbol."""
    return BYTE_CODES[data], offsets


def word_symbols(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word between white space is a symbol."""
    words = Words(data, offsets)
    return words.hashes(), words.first


def document_order(batch: pa.RecordBatch) -> np.ndarray:
    """The place of each row's document among those of the batch; a null id comes first."""
    doc = pc.rank(batch["doc"], "ascending", null_placement="at_start", tiebreaker="dense").to_numpy()
    copy = batch["copy"].to_numpy()
    order = np.lexsort((copy, doc))
    place = np.zeros(len(order), np.int64)
    place[order[1:]] = np.cumsum((doc[order][1:] != doc[order][:-1]) | (copy[order][1:] != copy[order][:-1]))
    return place


def combined(batch: pa.RecordBatch, place: np.ndarray, found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """Passages (row of ``batch``, anchor, passage hash, start, number of starts) as rows to be shuffled.

    Of equal passages only the earliest has to meet those of other tasks, and
    it is marked as ``followed``.  The ``later`` ones are settled: a number
    that spreads them evenly takes the place of their anchor, so text that
    recurs everywhere doesn't pile up in one task.
    """
    row, anchor, passage, at, starts = (np.concatenate(x) for x in zip(*found, strict=True))
    turn = (place[row] << 32) + at
    order = np.lexsort((turn, passage))
    same = (passage[order][1:] == passage[order][:-1]) & (anchor[order][1:] == anchor[order][:-1])
    later, followed = np.zeros(len(row), bool), np.zeros(len(row), bool)
    later[order[1:][same]] = True
    followed[order[:-1][same]] = True
    anchor = np.where(later, mixed(anchor + turn.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)), anchor)
    rows = pa.array(row)
    columns = [pa.array(anchor.view(np.int64)), pa.array(passage.view(np.int64)), batch["doc"].take(rows), batch["copy"].take(rows)]
    columns += [pa.array(at.astype(np.int32)), pa.array(starts.astype(np.int32)), pa.array(later), pa.array(followed)]
    return pa.RecordBatch.from_arrays(columns, names=["anchor", "passage", "doc", "copy", "at", "starts", "later", "followed"])


def passages(docs: DataFrame, symbols_of: Callable, window: int, run: int) -> DataFrame:
    """The passages of every text of ``docs`` (``doc``, ``copy``, ``text``).

    Which equal passages are settled before the shuffle depends on the order
    of the texts in a task.  A repeated task must see the same order, as it
    does when texts are read from files or sorted.
    """
    step = BLOCK_BYTES

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place, held, count = document_order(batch), [], 0
            for row, data, offsets in blocks(batch["text"]):
                symbols, first = symbols_of(data, offsets)
                for low in range(0, max(1, len(symbols)), step):  # more than once only for a very long text
                    part = symbols[low : low + step + window - 1]
                    inside = np.clip(first - low, 0, len(part))
                    anchor, passage, at, starts = passages_of(part, inside, window, run)
                    if not len(at):
                        continue
                    owner = np.searchsorted(first, at + low, "right") - 1
                    held.append((owner + row, anchor, passage, at + low - first[owner], starts))
                    count += len(at)
                    if count >= TOGETHER:
                        yield combined(batch, place, held)
                        held, count = [], 0
            if held:
                yield combined(batch, place, held)

    return docs.mapInArrow(find, PASSAGES)


def recurring(found: DataFrame) -> DataFrame:
    """Passages whose anchor recurs.

    Of equal passages, one row is the ``first``; its ``copied`` tells whether
    others follow, and ``compare`` whether its anchor also stands in different
    passages, so that texts must be compared.  Firsts with neither are left
    out.  Rows are streamed in sorted order, so an anchor may stand in any
    number of passages.
    """

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last first passage: what follows it decides about it
        held_copied = joined = False  # joined: it isn't the first passage of its anchor
        last = (None, None)
        for batch in batches:
            settled = batch.filter(batch["later"])
            if settled.num_rows:
                yield _found(pa.Table.from_batches([settled]), False, True, False)
                batch = batch.filter(pc.invert(batch["later"]))
            if not batch.num_rows:
                continue
            anchor, passage = batch["anchor"].to_numpy(), batch["passage"].to_numpy()
            new_anchor = np.concatenate([[anchor[0] != last[0]], anchor[1:] != anchor[:-1]])
            new_passage = new_anchor | np.concatenate([[passage[0] != last[1]], passage[1:] != passage[:-1]])
            last = anchor[-1], passage[-1]
            others = np.flatnonzero(~new_passage)
            if len(others):
                yield _found(pa.Table.from_batches([batch.take(pa.array(others))]), False, True, False)
            firsts = np.flatnonzero(new_passage)
            followed = batch["followed"].to_numpy(zero_copy_only=False)
            copied = np.concatenate([[False], followed[firsts]])  # in front, the held one
            copied[np.searchsorted(firsts, others, "right")] = True
            copied[0] |= held_copied
            begins = np.concatenate([[not joined], new_anchor[firsts]])
            rows = pa.Table.from_batches([*([] if held is None else [held]), batch.take(pa.array(firsts))])
            if held is None:
                copied, begins = copied[1:], begins[1:]
            compare = ~begins | np.concatenate([~begins[1:], [False]])
            done = rows.num_rows - 1
            want = np.flatnonzero((compare | copied)[:done])
            if len(want):
                yield _found(rows.take(pa.array(want)), True, copied[want], compare[want])
            held = rows.slice(done).combine_chunks().to_batches()[0]
            held_copied, joined = bool(copied[done]), not begins[done]
        if held is not None and (held_copied or joined):
            yield _found(pa.Table.from_batches([held]), True, held_copied, joined)

    return dealt(found, "anchor").sortWithinPartitions("anchor", "passage", "doc", "copy", "at").mapInArrow(pick, FOUND)


def _found(rows: pa.Table, *flags: bool | np.ndarray) -> pa.RecordBatch:
    names = ["anchor", "doc", "copy", "at", "starts"]
    columns = [rows[c].combine_chunks() for c in names]
    columns += [pa.array(np.array(np.broadcast_to(x, rows.num_rows), bool)) for x in flags]
    return pa.RecordBatch.from_arrays(columns, names=[*names, "first", "copied", "compare"])


def excerpts(found: DataFrame, docs: DataFrame, ranges: Callable, window: int) -> DataFrame:
    """The bytes of every passage that must be compared.

    ``ranges(text, at, until)`` lists the bytes of ranges of symbols.  The
    places wanted of one document are gathered first, so a text is shuffled
    once however many passages it has.
    """
    places = F.collect_list(F.struct("anchor", "at", "starts", "copied"))
    wanted = found.where("compare").groupBy("doc", "copy").agg(places.alias("places"))
    joined = wanted.join(docs, same_document(wanted, docs)).select(wanted["doc"], wanted["copy"], "places", "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = column_bytes(batch["text"])
            counts = np.diff(batch["places"].offsets.to_numpy())
            fields = dict(zip(("anchor", "at", "starts", "copied"), batch["places"].flatten().flatten(), strict=True))
            at = fields["at"].to_numpy().astype(np.int64)
            until = at + fields["starts"].to_numpy() - 1 + window
            edges = np.concatenate([[0], np.cumsum(counts)])
            pieces: list[bytes] = []
            for i in range(batch.num_rows):
                own = slice(edges[i], edges[i + 1])
                pieces += ranges(data[offsets[i] : offsets[i + 1]], at[own], until[own])
            row = pa.array(np.repeat(np.arange(batch.num_rows), counts))
            yield pa.RecordBatch.from_arrays(
                [fields["anchor"], batch["doc"].take(row), batch["copy"].take(row)]
                + [fields["at"], fields["starts"], fields["copied"], pa.array(pieces, pa.binary())],
                names=["anchor", "doc", "copy", "at", "starts", "copied", "excerpt"],
            )

    return joined.mapInArrow(cut, EXCERPTS)


def single_windows(parts: DataFrame, symbols_of: Callable, window: int) -> DataFrame:
    """Every window of the excerpts as a passage with an anchor of its own."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place, starts = document_order(batch), batch["at"].to_numpy()
            for row, data, offsets in blocks(batch["excerpt"]):
                symbols, first = symbols_of(data, offsets)
                counts = np.maximum(np.diff(first) - window + 1, 0)
                owner = np.repeat(np.arange(len(counts)), counts)
                inside = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
                one, two = np.zeros(len(owner), np.uint64), np.zeros(len(owner), np.uint64)
                for i in range(window):
                    symbol = symbols[first[owner] + inside + i]
                    one = one * np.uint64(0xD6E8FEB86659FD93) + symbol
                    two = mixed(two + symbol)
                at = starts[owner + row] + inside
                yield combined(batch, place, [(owner + row, mixed(one), two, at, np.ones(len(at), np.int64))])

    # Sorted, so that a repeated task settles the same windows.
    return parts.sortWithinPartitions("doc", "copy", "at").mapInArrow(split, PASSAGES)


def repeated_spans(
    docs: DataFrame, symbols_of: Callable, ranges: Callable, compare: Callable, window: int, run: int, keep_first: bool, crowd: int = 20_000
) -> DataFrame:
    """Spans of symbols (``doc``, ``copy``, ``at``, ``until``) covered by windows that recur.

    With ``keep_first`` the first occurrence of a window, in the order of
    documents and positions, isn't reported.  ``compare(excerpts)`` finds the
    repeated windows among the excerpts of whole anchors, given in document
    order; it returns excerpt, first and last symbol of each span.  An anchor
    that stands in more than ``crowd`` different passages is never gathered:
    its windows are matched one by one, in a sorted stream.
    """
    found = stage(recurring(passages(docs, symbols_of, window, run)), "recurring")
    parts = stage(excerpts(found, docs, ranges, window), "excerpts")

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_anchors(batches):
            index, low, high = compare(group)
            if len(index):
                rows, at = pa.array(index), group["at"].to_numpy()[index]
                yield pa.RecordBatch.from_arrays(
                    [group["doc"].take(rows), group["copy"].take(rows), pa.array((at + low).astype(np.int32)), pa.array((at + high).astype(np.int32))],
                    names=["doc", "copy", "at", "until"],
                )

    def matched(rows: DataFrame) -> DataFrame:
        which = ~F.col("first") if keep_first else F.col("copied")
        return rows.where(which).select("doc", "copy", "at", (F.col("at") + F.col("starts") - 1 + window).alias("until"))

    crowded = parts.groupBy("anchor").count().where(F.col("count") > crowd).select("anchor")
    spans, few = matched(found), parts
    if crowded.limit(1).count():
        few = parts.join(crowded, "anchor", "left_anti")
        single = single_windows(parts.join(crowded, "anchor", "left_semi"), symbols_of, window)
        spans = spans.union(matched(recurring(single)))
    together = dealt(few, "anchor").sortWithinPartitions("anchor", "doc", "copy", "at")
    return spans.union(together.mapInArrow(solve, SPANS))


def whole_anchors(batches: Iterator[pa.RecordBatch], about: int = 1000) -> Iterator[pa.RecordBatch]:
    """Rows sorted by anchor, in batches of about ``about`` rows that never part an anchor."""
    held: list[pa.RecordBatch] = []
    rows, last = 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        anchors = batch["anchor"].to_numpy()
        low = 0
        for b in np.flatnonzero(np.concatenate([[anchors[0] != last], anchors[1:] != anchors[:-1]])):
            if rows + b - low >= about:
                yield _one([*held, batch.slice(low, b - low)])
                held, rows, low = [], 0, b
        held.append(batch.slice(low))
        rows, last = rows + batch.num_rows - low, anchors[-1]
    if held:
        yield _one(held)


def _one(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.concat_batches(batches)


def gathered(rows: DataFrame, spans: DataFrame) -> DataFrame:
    """``row``, ``text`` and the list ``spans`` of its document, null if it has none."""
    lists = spans.groupBy("doc", "copy").agg(F.sort_array(F.collect_list(F.struct("at", "until"))).alias("spans"))
    return rows.join(lists, same_document(rows, lists), "left").select("row", "text", "spans")


def merged(spans: pa.Scalar) -> list[tuple[int, int]]:
    """Sorted spans without overlaps; spans that touch become one."""
    out: list[tuple[int, int]] = []
    for span in spans.as_py() or []:
        low, high = span["at"], span["until"]
        if out and low <= out[-1][1]:
            out[-1] = out[-1][0], max(high, out[-1][1])
        else:
            out.append((low, high))
    return out
