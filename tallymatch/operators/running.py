"""Running totals and last known values in groups of any size."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymatch.operators.prepare import quote
from tallymatch.workdir import materialize

_BLOCK, _AT, _BEFORE = "__tallymatch_block", "__tallymatch_at", "__tallymatch_before"


def running(
    rows: DataFrame, group: Sequence[str], order: Sequence[str], totals: Sequence[str] = (), latest: Sequence[str] = ()
) -> DataFrame:
    """``rows`` with running columns, counted through each group in ascending order, NULL first.

    A column in ``totals`` becomes its sum up to and including the row, one in
    ``latest`` the last value up to the row that isn't NULL.  Rows equal in
    ``order`` follow each other in any order; NULL keys form a group.

    A window over a group would send all of it to one task.  So the rows are
    written once to the shared checkpoint folder, sorted into blocks of about
    equal size; each block is counted on its own and then raised by what its
    group had before it.
    """
    keys = [F.col(quote(c)) for c in group]
    place = [*(F.col(quote(c)) for c in order), F.col(_AT)]
    numbered = rows.withColumn(_AT, F.monotonically_increasing_id())
    blocks = materialize(numbered.repartitionByRange(*keys, *place).withColumn(_BLOCK, F.spark_partition_id()), "running")

    def known_at(c):
        return F.when(F.col(quote(c)).isNotNull(), F.struct(*[p.alias(f"p{i}") for i, p in enumerate(place)]))

    of_block = blocks.groupBy(*keys, _BLOCK).agg(
        F.lit(True).alias(_BEFORE),
        *(F.sum(quote(c)).alias(f"{_BEFORE}_{c}") for c in totals),
        *(F.max_by(F.col(quote(c)), known_at(c)).alias(f"{_BEFORE}_{c}") for c in latest),
    )
    earlier = Window.partitionBy(*keys).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    # Only a group that began in an earlier block has anything before it: at most one for each block.
    before = of_block.select(
        *(k.alias(f"{_BEFORE}_key{i}") for i, k in enumerate(keys)),
        F.col(_BLOCK).alias(f"{_BLOCK}s"),
        F.last(_BEFORE).over(earlier).alias(_BEFORE),
        *(F.sum(quote(f"{_BEFORE}_{c}")).over(earlier).alias(f"{_BEFORE}_{c}") for c in totals),
        *(F.last(quote(f"{_BEFORE}_{c}"), ignorenulls=True).over(earlier).alias(f"{_BEFORE}_{c}") for c in latest),
    ).where(_BEFORE)

    so_far = Window.partitionBy(_BLOCK, *keys).orderBy(*place).rowsBetween(Window.unboundedPreceding, 0)
    counted = blocks.withColumns(
        {c: F.sum(quote(c)).over(so_far) for c in totals} | {c: F.last(quote(c), ignorenulls=True).over(so_far) for c in latest}
    )
    same = [k.eqNullSafe(F.col(f"{_BEFORE}_key{i}")) for i, k in enumerate(keys)]
    met = counted.join(before, reduce(lambda a, b: a & b, same, F.col(_BLOCK) == F.col(f"{_BLOCK}s")), "left")

    def raised(c):
        here, there = F.col(quote(c)), F.col(quote(f"{_BEFORE}_{c}"))
        return F.coalesce(here + there, here, there) if c in totals else F.coalesce(here, there)

    return met.select(*(raised(c).alias(c) if c in {*totals, *latest} else F.col(quote(c)) for c in rows.columns))
