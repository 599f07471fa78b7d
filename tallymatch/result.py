"""The outcome of a reconciliation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymatch.functions.money import MONEY_TYPE

REASON = "reason"


@dataclass(frozen=True)
class Result:
    """Matched side-1 rows and each side's exception rows.

    ``matched`` has side 1's consolidated columns.  ``unmatched_left`` and
    ``unmatched_right`` have their side's columns plus a string ``reason``;
    a side with nothing to report is an empty frame, never absent.
    """

    matched: DataFrame
    unmatched_left: DataFrame
    unmatched_right: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """The three outputs under the folder names a run writes them to."""
        return {
            "matchedDF": self.matched,
            "unmatchedDF_1": self.unmatched_left,
            "unmatchedDF_2": self.unmatched_right,
        }

    def data_columns(self, side: int) -> list[str]:
        frame = self.matched if side == 1 else self.unmatched_right
        return [c for c in frame.columns if c != REASON]

    def stacked(
        self,
        names: Sequence[str] | None = None,
        left: Sequence[Column] | None = None,
        right: Sequence[Column] | None = None,
    ) -> DataFrame:
        """One frame: ``side`` (1 or 2), the data columns, ``reason`` (NULL when matched).

        By default each side's data columns are renamed by position to
        ``names`` (side 1's names when omitted); ``left`` / ``right`` give
        explicit column expressions per side instead.
        """
        if names is None:
            names = self.data_columns(1)

        def project(frame: DataFrame, side: int, exprs, reason: Column) -> DataFrame:
            if exprs is None:
                cols = [c for c in frame.columns if c != REASON]
                if len(cols) != len(names):
                    raise ValueError(f"side {side} has columns {cols}, cannot name them {list(names)}")
                exprs = [F.col("`" + c.replace("`", "``") + "`").alias(n) for c, n in zip(cols, names)]
            return frame.select(F.lit(side).cast("int").alias("side"), *exprs, reason.alias(REASON))

        null_reason = F.lit(None).cast("string")
        return (
            project(self.matched, 1, left, null_reason)
            .unionByName(project(self.unmatched_left, 1, left, F.col(REASON)))
            .unionByName(project(self.unmatched_right, 2, right, F.col(REASON)))
        )


def side_amounts(result: Result) -> list[Column]:
    """Each side's amount: its last data column, text read as a plain number."""
    out = []
    for side, frame in ((1, result.matched), (2, result.unmatched_right)):
        name = result.data_columns(side)[-1]
        column = F.col("`" + name.replace("`", "``") + "`")
        out.append(F.trim(column).try_cast(MONEY_TYPE) if dict(frame.dtypes)[name] == "string" else column.cast("decimal(38,6)"))
    return out


def summarize(stacked: DataFrame, amount: str = "AMOUNT") -> DataFrame:
    """Audit table of a stacked result: rows and amount total per side and outcome.

    ``outcome`` is ``matched`` for rows without a reason, else the reason.
    """
    outcome = F.coalesce(F.col(REASON), F.lit("matched"))
    return stacked.groupBy("side", outcome.alias("outcome")).agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.sum(F.col(amount)).alias("amount_total"),
    )
