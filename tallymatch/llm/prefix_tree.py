"""Tree of the turns that conversations share from their beginning.

A node stands for a sequence of first turns.  Sums over subtrees come from an
Euler tour: each node is entered and left once, the tour's steps are ranked as
a linked list, and the sums up to a node's two steps give its subtree's.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymatch.llm.scan import running, without_last
from tallymatch.llm.staging import dealt, stage

BLOCK = 1 << 18  # steps of the tour that one task links in memory at once
SUMS = ("steps", "leaves", "saved")
PREFIX = ("depth", "h1", "h2")


def prefixes(turns: DataFrame) -> DataFrame:
    """Every conversation's sequences of first turns: ``conv``, the hashed sequence, the one before, the last text's ``bytes``."""
    content = turns.withColumns({"h1": F.xxhash64("role", "text"), "h2": F.xxhash64(F.lit(1), "text", "role"), "bytes": F.octet_length("text").cast("long")})
    content = content.withColumns({"own1": F.col("h1"), "own2": F.col("h2")})
    return stage(running(content, ["conv"], ["turn"], ["role", "text"], ["h1", "h2"]).withColumnRenamed("at", "depth").drop("turn"), "prefixes")


def _with_parents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the depth and hashes of the sequence without its last turn."""
    for batch in batches:
        names = [*PREFIX, "conv", "n_convs", "bytes"]
        shorter = [without_last(batch[f"h{i}"].to_numpy(), batch[f"own{i}"].to_numpy()) for i in (1, 2)]
        above = batch["depth"].to_numpy() - 1
        yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), *map(pa.array, (above, *shorter))], names=[*names, "above", "p1", "p2"])


def digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined, ascending numbers ``conv`` of each sequence.

    Numbers are joined where they are sorted, and only these lists are
    brought together, as many conversations may be the same.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.column_stack([batch[c].to_numpy() for c in PREFIX])
            begins = np.flatnonzero(np.concatenate([[True], (own[1:] != own[:-1]).any(axis=1)])) if len(own) else np.zeros(0, int)
            numbers = [str(x) for x in batch["conv"].to_pylist()]
            lists = [",".join(numbers[a:b]) for a, b in zip(begins, [*begins[1:], len(own)], strict=True)] if len(own) else []
            first = batch.take(pa.array(begins))
            yield pa.RecordBatch.from_arrays([*(first[c] for c in (*PREFIX, "conv")), pa.array(lists, pa.string())], names=[*PREFIX, "low", "text"])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, hashlib.sha256()
        names = [*PREFIX, "ends_sha256"]
        for batch in batches:
            rows: list[tuple] = []
            for *own, text in zip(*(batch[c].to_pylist() for c in (*PREFIX, "text")), strict=True):
                if own == key:
                    state.update(b",")
                else:
                    if key:
                        rows.append((*key, state.hexdigest()))
                    key, state = own, hashlib.sha256()
                state.update(text.encode())
            yield _rows(rows, names)
        yield _rows([(*key, state.hexdigest())] if key else [], names)

    keys = "depth long, h1 long, h2 long"
    lists = ends.repartitionByRange(*PREFIX, "conv").sortWithinPartitions(*PREFIX, "conv").mapInArrow(join, f"{keys}, low long, text string")
    return dealt(lists, *PREFIX).sortWithinPartitions(*PREFIX, "low").select(*PREFIX, "text").mapInArrow(hashed, f"{keys}, ends_sha256 string")


def _rows(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.string() if n.endswith("sha256") else pa.int64()) for c, n in zip(columns, names, strict=True)], names=names)


def tour(nodes: DataFrame) -> DataFrame:
    """The steps into and out of each node, each with the ``next`` one.

    The step into a node is named by its parent and its number among the
    children, that out of it by the node and the number 0, so both neighbours
    of a node are known without looking them up.
    """

    def step(conv, depth, child):
        return F.struct(F.col(conv).alias("conv"), F.col(depth).cast("long").alias("depth"), child.cast("long").alias("child"))

    zero, one = F.lit(0), F.lit(1)
    enter = F.struct(
        step("parent", "above", F.col("at")).alias("step"),
        step("conv", "depth", F.when(F.col("children") > 0, one).otherwise(zero)).alias("next"),
        (F.col("children") == 0).cast("long").alias("leaves"), F.col("saving").alias("saved"), F.lit(True).alias("enters"),
    )
    following = step("parent", "above", F.when(F.col("at") < F.col("siblings"), F.col("at") + 1).otherwise(zero))
    leave = F.struct(
        step("conv", "depth", zero).alias("step"), F.when(F.col("depth") > 0, following).alias("next"),
        F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved"), F.lit(False).alias("enters"),
    )
    return nodes.select("conv", "depth", F.explode(F.array(enter, leave)).alias("x")).select("conv", "depth", "x.*")


def ranked(steps: DataFrame, block: int = BLOCK) -> DataFrame:
    """Rank the tour: ``steps``, ``leaves`` and ``saved`` up to and including each step.

    Steps of neighbouring conversations are linked to chains in blocks of
    bounded size.  The chains, far fewer, are then ranked by pointer jumping:
    each round doubles how far a chain sees back.
    """

    def chain(table: pd.DataFrame) -> pa.RecordBatch:
        own, ahead = (pd.MultiIndex.from_arrays([table[f"{k}{i}"] for i in range(3)]) for k in ("step", "next"))
        to = own.get_indexer(ahead)
        before = np.full(len(to), -1)
        before[to[to >= 0]] = np.flatnonzero(to >= 0)
        first = np.arange(len(to))
        sums = [np.ones(len(to), np.int64), table["leaves"].to_numpy().copy(), table["saved"].to_numpy().copy()]
        while (live := np.flatnonzero(before >= 0)).size:
            back = before[live]
            for s in sums:
                s[live] += s[back]
            first[live], before[live] = first[back], before[back]
        out = table[["conv", "depth", "enters"]].copy()
        for i in range(3):
            out[f"head{i}"] = table[f"step{i}"].to_numpy()[first]
        for name, s in zip(SUMS, sums, strict=True):
            out[name] = s
        out["tail"] = to < 0
        for i in range(3):
            out[f"next{i}"] = table[f"next{i}"]
        return pa.RecordBatch.from_pandas(out, preserve_index=False)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            held.append(batch.to_pandas())
            if sum(map(len, held)) >= block:
                yield chain(pd.concat(held, ignore_index=True))
                held = []
        if held:
            yield chain(pd.concat(held, ignore_index=True))

    parts = ("conv", "depth", "child")
    end = {f"next{i}": F.coalesce(F.col("next")[p], F.lit(-9)) for i, p in enumerate(parts)}  # the last step's next has depth -9
    flat = steps.withColumns({f"step{i}": F.col("step")[p] for i, p in enumerate(parts)} | end).drop("step", "next")
    schema = "conv long, depth long, enters boolean, head0 long, head1 long, head2 long, steps long, leaves long, saved long, tail boolean, next0 long, next1 long, next2 long"
    chained = flat.repartitionByRange("conv", "depth").sortWithinPartitions("conv", "depth").mapInArrow(link, schema)
    head, ahead = (F.struct(*(F.col(f"{k}{i}").alias(p) for i, p in enumerate(parts))) for k in ("head", "next"))
    chained = stage(chained.select("conv", "depth", "enters", head.alias("head"), *SUMS, "tail", ahead.alias("next")), "chains")

    # Each chain looks back at the one before it.
    back = chained.where("tail and next.depth != -9").select(F.col("next").alias("chain"), F.col("head").alias("back"), *SUMS)
    back = stage(back, "ranks")
    while True:
        seen = back.select(F.col("chain").alias("back"), F.col("back").alias("further"), *(F.col(c).alias(f"more_{c}") for c in SUMS))
        going = back.where("back is not null").join(seen, "back", "left")
        further = going.select("chain", F.col("further").alias("back"), *((F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in SUMS))
        back = stage(back.where("back is null").union(further), "ranks")
        if not back.where("back is not null").limit(1).count():
            break
    earlier = back.select(F.col("chain").alias("head"), *(F.col(c).alias(f"more_{c}") for c in SUMS))
    joined = chained.join(earlier, "head", "left")
    return joined.select("conv", "depth", "enters", *((F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in SUMS))


def prefix_tree(
    turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
    block: int = BLOCK,
) -> DataFrame:
    """Merge conversations from their first turn on, and count what sharing saves.

    ``turns`` has an integer ``id_col``; turns are ordered by ``turn_col``,
    null first, then by role and text.  Null roles and texts count as empty;
    rows without id belong to no conversation and are left out; other columns
    are ignored.  ``conversations`` lists all ids, also those without turns;
    by default they are those of ``turns``.

    Returns a row for each different sequence of first turns, from the empty
    one at ``depth`` 0: ``conv_id``, the smallest conversation that begins so,
    ``parent_conv_id``, that of the sequence without its last turn, ``n_convs``
    and ``n_children``; over the sequences that continue it, and itself,
    ``n_leaves``, those that nothing continues, and ``saved_tokens``, the bytes
    of last texts that needn't be repeated; and ``ends_sha256`` over the ids of
    conversations that end here.  Without conversations there are no rows.
    A task holds about ``block`` steps of the tour in memory.
    """
    columns = {"conv": F.col(id_col).cast("long"), "turn": F.col(turn_col), "role": F.coalesce(role_col, F.lit("")), "text": F.coalesce(text_col, F.lit(""))}
    turns = turns.select(*(c.alias(n) for n, c in columns.items())).where("conv is not null")
    every = (turns if conversations is None else conversations.select(F.col(id_col).cast("long").alias("conv")).where("conv is not null")).select("conv").distinct()
    held = prefixes(turns)

    ends = held.groupBy("conv").agg(F.max(F.struct(*PREFIX)).alias("end"))
    empty = F.struct(*(F.lit(0).cast("long").alias(c) for c in PREFIX))
    ends = every.join(ends, "conv", "left").select(F.coalesce("end", empty).alias("end"), "conv").select("end.*", "conv")

    root = every.agg(F.min("conv").alias("conv"), F.count("*").alias("n_convs")).where("n_convs > 0")
    nodes = held.groupBy(*PREFIX).agg(F.min("conv").alias("conv"), F.count("*").alias("n_convs"), *(F.any_value(c).alias(c) for c in ("own1", "own2", "bytes")))
    nodes = nodes.unionByName(root.selectExpr("0L depth", "0L h1", "0L h2", "conv", "n_convs", "0L own1", "0L own2", "0L bytes"))
    nodes = stage(nodes.mapInArrow(_with_parents, "depth long, h1 long, h2 long, conv long, n_convs long, bytes long, above long, p1 long, p2 long"), "nodes")
    parents = nodes.select(F.col("depth").alias("above"), F.col("h1").alias("p1"), F.col("h2").alias("p2"), F.col("conv").alias("parent"))
    nodes = stage(nodes.join(parents, ["above", "p1", "p2"], "left").withColumn("parent", F.coalesce("parent", "conv")).drop("p1", "p2"), "nodes")
    counts = stage(nodes.groupBy("parent", "above").agg(F.count("*").alias("n")), "children")
    placed = running(nodes, ["parent", "above"], ["conv"])
    placed = placed.join(counts.withColumnRenamed("n", "siblings"), ["parent", "above"])
    below = counts.select(F.col("parent").alias("conv"), F.col("above").alias("depth"), F.col("n").alias("children"))
    placed = placed.join(below, ["conv", "depth"], "left").na.fill(0, ["children"])
    placed = stage(placed.withColumn("saving", (F.col("n_convs") - 1) * F.col("bytes")), "placed")

    order = ranked(tour(placed), block)
    inside = order.groupBy("conv", "depth").agg(*(F.sum(F.when(F.col("enters"), -F.col(c)).otherwise(F.col(c))).alias(c) for c in ("leaves", "saved")))
    none = hashlib.sha256().hexdigest()
    found = placed.join(inside, ["conv", "depth"]).join(digests(ends), list(PREFIX), "left")
    return found.select(
        F.col("conv").alias("conv_id"), "depth", F.when(F.col("depth") > 0, F.col("parent")).alias("parent_conv_id"), "n_convs", F.col("children").alias("n_children"),
        (F.col("leaves") + (F.col("children") == 0).cast("long")).alias("n_leaves"), (F.col("saved") + F.col("saving")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(none)).alias("ends_sha256"),
    )
