"""Running positions and hashes over sorted groups, however large a group is."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallymatch.llm.staging import stage

BASE = 0x9E3779B97F4A7C15


def _powers(exponents: np.ndarray) -> np.ndarray:
    return np.power(np.uint64(BASE), exponents.astype(np.uint64))


def _back(exponents: np.ndarray) -> np.ndarray:
    return np.power(np.uint64(pow(BASE, -1, 2**64)), exponents.astype(np.uint64))


def without_last(hashed: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hashes of sequences without their last values."""
    return ((hashed.view(np.uint64) - last.view(np.uint64)) * np.uint64(pow(BASE, -1, 2**64))).view(np.int64)


def _codes(batch: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    return np.column_stack([batch[c].to_numpy() for c in columns])


def running(df: DataFrame, group: Sequence[str], order: Sequence[str], ties: Sequence[str] = (), hashes: Sequence[str] = ()) -> DataFrame:
    """``df`` without ``ties``, with ``at``, each row's position from 1 in its group.

    Groups are told apart by the integer columns ``group``, without nulls, and
    sorted by ``order``, then ``ties``.  Each column of ``hashes`` becomes the
    hash of the sequence of its values up to the row.

    Rows are dealt out by ranges of ``group`` and ``order``, so a large group
    is shared by many tasks; what one range leaves open is added to the next.
    Only rows equal in all of them stay together.
    """
    spread = df.repartitionByRange(*group, *order).sortWithinPartitions(*group, *order, *ties)
    kept = spread.drop(*ties).withColumn("part", F.spark_partition_id())
    schema = T.StructType([*kept.schema.fields, T.StructField("at", T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, at, sums = None, 0, np.zeros(len(hashes), np.uint64)
        for batch in batches:
            if not batch.num_rows:
                continue
            own = _codes(batch, group)
            begins = np.concatenate([[last is None or bool((own[0] != last).any())], (own[1:] != own[:-1]).any(axis=1)])
            index = np.arange(len(own))
            start = np.maximum.accumulate(np.where(begins, index, -1))
            carried = start < 0
            place = np.where(carried, at + index + 1, index - start + 1)
            columns = {c: batch[c] for c in batch.schema.names}
            up = _powers(index)
            for j, name in enumerate(hashes):
                # The last value counts once, the one before BASE times, and so on.
                total = np.concatenate([[np.uint64(0)], np.cumsum(batch[name].to_numpy().view(np.uint64) * _back(index))])
                value = (total[1:] - total[np.maximum(start, 0)]) * up
                value[carried] += sums[j] * up[carried] * np.uint64(BASE)
                columns[name] = pa.array(value.view(np.int64))
                sums[j] = value[-1]
            last, at = own[-1], int(place[-1])
            yield pa.RecordBatch.from_arrays([*columns.values(), pa.array(place)], names=schema.names)

    counted = stage(kept.mapInArrow(count, schema), "running")
    keys = F.struct(*group)
    ends = counted.groupBy("part").agg(F.min(keys).alias("first"), F.max(F.struct(*group, "at", *hashes)).alias("last"))
    carry = _carried([(r["part"], tuple(r["first"]), tuple(r["last"])) for r in ends.orderBy("part").collect()], len(group))
    if not carry:
        return counted.drop("part")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, own = batch["part"].to_numpy(), _codes(batch, group)
            columns = {c: batch[c] for c in batch.schema.names}
            at = columns["at"].to_numpy().copy()
            sums = {c: columns[c].to_numpy().view(np.uint64).copy() for c in hashes}
            for p in np.unique(part):
                if int(p) in carry:
                    first, before, states = carry[int(p)]
                    rows = (part == p) & (own == np.array(first)).all(axis=1)
                    for c, state in zip(hashes, states, strict=True):
                        sums[c][rows] += np.uint64(state) * _powers(at[rows])
                    at[rows] += before
            columns |= {"at": pa.array(at), **{c: pa.array(v.view(np.int64)) for c, v in sums.items()}}
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=batch.schema.names)

    return counted.mapInArrow(add, schema).drop("part")


def _carried(ends: list[tuple], width: int) -> dict[int, tuple]:
    """For each range that continues a group: the group, and its count and hashes before the range."""
    carry: dict[int, tuple] = {}
    group, at, states = None, 0, []
    for part, first, last in ends:
        more, values = last[width], [v % 2**64 for v in last[width + 1 :]]
        if first == group:
            carry[part] = (first, at, states)
            if last[:width] == group:
                values = [(s * pow(BASE, more, 2**64) + v) % 2**64 for s, v in zip(states, values, strict=True)]
                more += at
        group, at, states = last[:width], more, values
    return carry
