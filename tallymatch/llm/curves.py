"""Approximate nearest neighbours along shifted space-filling curves.

Vectors are projected to a few dimensions in several ways, and each projection
is ordered along a Hilbert curve.  Near vectors are mostly near on one of the
curves, so a query is compared with its neighbours on each, and the best of
all are ranked by exact distance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DIMENSIONS, BITS = 4, 13  # a key has 52 bits at most, which a double holds exactly
MOST_BLOCKS = 1 << 16


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of points with coordinates of ``bits`` bits, one row each."""
    x = cells.astype(np.int64).T.copy()
    top = 1 << (bits - 1)
    level = top
    while level > 1:  # undo the rotation of each level of cubes
        low = level - 1
        for i in range(len(x)):
            flip = (x[i] & level) != 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(flip, x[0] ^ low, x[0] ^ swap)
            x[i] ^= swap
        level >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    gray = np.zeros_like(x[0])
    level = top
    while level > 1:
        gray = np.where(x[-1] & level, gray ^ (level - 1), gray)
        level >>= 1
    x ^= gray
    keys = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for row in x:
            keys = keys << 1 | row >> bit & 1
    return keys


def axes_of(vectors: DataFrame, curves: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and, for each curve, random axes within the directions of most variance.

    The moments are summed over all vectors; their size depends on the
    dimension alone.
    """

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch["vector"])
                x = np.hstack([np.ones((len(x), 1)), x])
                total = x.T @ x + (0 if total is None else total)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "sum"])

    sums = vectors.mapInArrow(moments, "place long, sum double").groupBy("place").agg(F.sum("sum").alias("sum")).orderBy("place").toPandas()["sum"].to_numpy()
    size = int(len(sums) ** 0.5)
    sums = sums.reshape(size, size)
    mean = sums[0, 1:] / sums[0, 0]
    spread, directions = np.linalg.eigh(sums[1:, 1:] / sums[0, 0] - np.outer(mean, mean))
    rng = np.random.default_rng(seed)
    mixes = rng.normal(size=(curves, size - 1, min(DIMENSIONS, size - 1))) * np.sqrt(np.maximum(spread, 0))[:, None]
    axes = directions @ np.array([np.linalg.qr(m)[0] for m in mixes])
    widths = np.sqrt(np.maximum(np.einsum("cid,ij,cjd->cd", axes, directions * spread @ directions.T, axes), 1e-30))
    return mean, axes / widths[:, None, :]


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _gaps(base: DataFrame, tried: pa.Table, blocks_of: Callable[[np.ndarray], np.ndarray], count: int) -> np.ndarray:
    """How many blocks lie between each tried query and its true neighbours, one column for each ordering."""
    if not tried.num_rows:
        return np.zeros((0, 1), np.int64)
    sent = base.sparkSession.sparkContext.broadcast((tried["id"].to_numpy(), _matrix(tried["vector"].combine_chunks())))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, asked = sent.value
        ids, x = own[:0], asked[:0]
        for batch in batches:
            ids, x = np.append(ids, batch["id"].to_numpy()), np.vstack([x, _matrix(batch["vector"])]) if batch.num_rows else x
            distance = (x**2).sum(axis=1) - 2 * asked @ x.T
            distance[own[:, None] == ids] = np.inf
            near = np.argsort(distance, axis=1)[:, :count]
            kept, place = np.unique(near, return_inverse=True)
            found = np.take_along_axis(distance, near, axis=1).ravel()
            ids, x, place = ids[kept], x[kept], place.ravel()
        if len(ids):
            query = np.repeat(np.arange(len(own)), near.shape[1])
            gaps = np.abs(blocks_of(asked)[query] - blocks_of(x)[place])
            some = np.isfinite(found)
            columns = [pa.array(query[some]), pa.array(found[some]), pa.array(list(gaps[some]), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["query", "distance", "gaps"])

    rank = F.row_number().over(Window.partitionBy("query").orderBy("distance"))
    found = base.select("id", "vector").mapInArrow(search, "query long, distance double, gaps array<long>").withColumn("rank", rank)
    gaps = found.where(F.col("rank") <= count).select("gaps").toArrow()["gaps"].to_pylist()
    return np.array(gaps, np.int64) if gaps else np.zeros((0, 1), np.int64)


def _window(gaps: np.ndarray, recall: float) -> tuple[int, int]:
    """Number of orderings, and of blocks on either side, that reach the share ``recall`` with the fewest comparisons."""
    if not len(gaps):
        return 1, 0
    nearest_on = np.minimum.accumulate(gaps, axis=1)
    reaches = np.quantile(nearest_on, recall, axis=0, method="higher").astype(int)
    used = int(np.argmin(np.arange(1, len(reaches) + 1) * (reaches + 1)))
    return used + 1, int(reaches[used])


def nearest(
    vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
    count: int = 10, curves: int = 8, block: int = 2048, recall: float = 0.95, trials: int = 200, seed: int = 1,
) -> DataFrame:
    """The ``count`` nearest vectors found for each query: ``query``, ``rank``, ``id`` and ``distance``.

    Distances are Euclidean, in double precision; ties go to the smaller id,
    and a vector isn't its own neighbour.  Each ordering is cut into blocks of
    about ``block`` vectors, and a query is compared with its own block and
    some more on either side.  How many more, and on how many orderings, up to
    ``curves``, follows from a full search for ``trials`` of the queries: as
    many as find the share ``recall`` of their neighbours.  Blocks grow once
    there are ``MOST_BLOCKS``, as every task holds their borders.  Vectors that are null,
    zero, of another length than most, or that hold null or non-finite
    components take no part.  Of equal vectors, the ``count + 1`` with the
    smallest ids are enough to answer exactly, so a vector in any number of
    copies makes no large group.  With fewer than ``count`` other vectors, all
    are returned.
    """
    number = F.col("vector")
    sound = number.isNotNull() & F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(number, lambda x: x != 0)
    kind = "array<float>" if vectors.schema[vector_col].dataType == queries.schema[vector_col].dataType == T.ArrayType(T.FloatType()) else "array<double>"
    named = [d.select(F.col(id_col).alias("id"), F.col(vector_col).cast(kind).alias("vector")).where(sound & F.col("id").isNotNull()) for d in (vectors, queries)]
    length = named[0].groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return vectors.sparkSession.createDataFrame([], "query long, rank int, id long, distance double")
    base, asked = (d.where(F.size("vector") == length["n"]) for d in named)
    mean, axes = axes_of(base.select("vector"), curves, seed)
    shifts = np.random.default_rng(seed).uniform(0, 1, (curves, axes.shape[2]))

    def keys(x: np.ndarray) -> list[np.ndarray]:
        x = x - mean
        cells = ((x @ own + 4 + shift) / 9 * (1 << BITS) for own, shift in zip(axes, shifts, strict=False))
        return [hilbert_keys(np.clip(c, 0, (1 << BITS) - 1), BITS) for c in cells]

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array(k.astype(np.float64)) for k in keys(_matrix(batch["vector"]))], names=names)

    names = [f"curve{i}" for i in range(curves)]
    parts = min(-(-length["count"] // block), MOST_BLOCKS)
    ordered = base.select("vector").mapInArrow(order, ", ".join(f"{c} double" for c in names))
    cuts = ordered.approxQuantile(names, [i / parts for i in range(1, parts)], 0.1 / parts) if parts > 1 else [[]] * curves
    borders = vectors.sparkSession.sparkContext.broadcast([np.unique(c) for c in cuts])

    def blocks_of(x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(b, k, "right") for b, k in zip(borders.value, keys(x), strict=False)], axis=1)

    tried = asked.select("id", "vector").dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(trials).toArrow()
    used, reach = _window(_gaps(base, tried, blocks_of, count), recall)
    axes = axes[:used]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            around = np.arange(-reach, reach + 1) if batch["query"][0].as_py() else np.zeros(1, np.int64)
            blocks = [(own[:, None] + around) | i << 32 for i, own in enumerate(blocks_of(_matrix(batch["vector"])).T)]
            inside = [((b & 0xFFFFFFFF) <= len(borders.value[i])) & (b >> 32 == i) for i, b in enumerate(blocks)]
            blocks, inside = np.hstack(blocks), np.hstack(inside)
            edges = np.append(0, np.cumsum(inside.sum(axis=1))).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(edges), pa.array(blocks[inside]))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["vector"], batch["query"], lists], names=["id", "vector", "query", "blocks"])

    copies = Window.partitionBy("vector").orderBy("id")
    few = base.withColumn("copy", F.dense_rank().over(copies)).where(F.col("copy") <= count + 1).select("id", "vector").dropDuplicates()
    placed = [
        rows.withColumn("query", F.lit(query)).mapInArrow(place, f"id long, vector {kind}, query boolean, blocks array<long>")
        for rows, query in ((few, False), (asked.dropDuplicates(), True))
    ]
    members = placed[0].union(placed[1]).select("id", "vector", "query", F.explode("blocks").alias("block"))

    def compare(table: pa.Table) -> pa.Table:
        query = table["query"].to_numpy()
        ids, x = table["id"].to_numpy(), _matrix(table["vector"].combine_chunks())
        found: list[tuple[np.ndarray, ...]] = []
        others, candidates = x[~query], ids[~query]
        for own, vector in zip(ids[query], x[query], strict=True):
            distance = np.sqrt(((others - vector) ** 2).sum(axis=1))
            near = np.arange(len(distance))
            if len(distance) > count + 1:
                near = np.flatnonzero(distance <= np.partition(distance, count)[count])
            best = near[np.lexsort((candidates[near], distance[near]))][: count + 1]
            best = best[candidates[best] != own][:count]
            found.append((np.full(len(best), own), candidates[best], distance[best]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(dict(zip(("query", "id", "distance"), columns, strict=True)))

    near = members.groupBy("block").applyInArrow(compare, "query long, id long, distance double")
    rank = F.row_number().over(Window.partitionBy("query").orderBy("distance", "id")).alias("rank")
    return near.repartition("query").dropDuplicates().select("query", rank, "id", "distance").where(F.col("rank") <= count)
