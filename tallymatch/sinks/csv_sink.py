"""CSV output that reads back unchanged.

Spark's CSV defaults lose information: outer spaces are trimmed on write and
an empty string comes back as NULL.  The options below write RFC 4180 quoting
(a quote inside a value is doubled), keep spaces, write NULL as an empty
field and ``''`` as ``""``; :func:`read_csv_folder` reads them back with the
two kept apart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallymatch.operators.reasons import CONFLICT, UNMATCHED
from tallymatch.result import REASON, Result

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}

# On read, only an unquoted empty field is NULL: no real cell holds this
# control character, so no text is mistaken for the null marker.
READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0001",
    "emptyValue": "",
    "mode": "FAILFAST",
}


def sink_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Replace folder ``path`` with ``df`` as CSV with a header row.

    Parallel by default (one part file per partition); ``single_file=True``
    funnels the last stage through one task, for small outputs only.  An
    empty frame still leaves a header-only file.  Write errors propagate.
    """
    out = df.repartition(1) if single_file else df
    out.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_csv_folder(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder written by :func:`sink_csv`; columns are cast to ``schema``."""
    as_text = StructType([StructField(f.name, StringType(), True) for f in schema.fields])
    raw = spark.read.schema(as_text).options(**READ_OPTIONS).csv(path)
    return raw.select(
        [F.col("`" + f.name.replace("`", "``") + "`").cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def sink_results(result: Result, out_dir: str, single_file: bool = False) -> dict[str, str]:
    """Write ``matchedDF``, ``unmatchedDF_1`` and ``unmatchedDF_2`` under ``out_dir``.

    All three folders are always replaced, header-only when empty, so no
    earlier run's output survives.  ``single_file`` writes one CSV file per
    folder.  Returns folder name to path.  Persist the
    sides first when the inputs are expensive: each write runs its own job.
    """
    paths = {}
    base = out_dir.rstrip("/")
    for name, frame in result.tables().items():
        path = f"{base}/{name}"
        sink_csv(frame, path, single_file)
        paths[name] = path
    return paths


def read_results(spark: SparkSession, paths: dict[str, str], schemas: dict[str, StructType]) -> DataFrame:
    """Every written row tagged with its ``folder``, columns aligned by name (missing ones NULL)."""
    frames = []
    for name, path in paths.items():
        frames.append(read_csv_folder(spark, path, schemas[name]).withColumn("folder", F.lit(name)))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def read_result(spark: SparkSession, paths: dict[str, str], schemas: dict[str, StructType]) -> Result:
    """A :class:`Result` whose three tables are read back from the folders a run wrote."""
    frames = {name: read_csv_folder(spark, paths[name], schemas[name]) for name in paths}
    return Result(frames["matchedDF"], frames["unmatchedDF_1"], frames["unmatchedDF_2"])


def sink_summarized(result: Result, out_dir: str, amounts: Sequence[Column], single_file: bool = False) -> list[tuple]:
    """Write a result's folders and count while writing: (side, outcome, rows, amount total).

    ``amounts`` gives each side's amount.  The figures are observed in the
    jobs that write the files, so nothing is read or computed a second time.
    Outcomes without rows are left out.
    """
    watched, seen = {}, []
    for (name, frame), side in zip(result.tables().items(), (1, 1, 2), strict=True):
        outcomes = (None,) if REASON not in frame.columns else (UNMATCHED, CONFLICT)
        measures = []
        for i, outcome in enumerate(outcomes):
            held = F.lit(True) if outcome is None else F.col(REASON) == outcome
            measures += [F.count_if(held).alias(f"n{i}"), F.sum(F.when(held, amounts[side - 1])).cast("decimal(38,6)").alias(f"total{i}")]
        watch = Observation()
        watched[name] = frame.observe(watch, *measures)
        seen.append((side, outcomes, watch))
    sink_results(Result(*watched.values()), out_dir, single_file)
    return [
        (side, outcome or "matched", watch.get[f"n{i}"], watch.get[f"total{i}"])
        for side, outcomes, watch in seen for i, outcome in enumerate(outcomes) if watch.get[f"n{i}"]
    ]


def write_and_reload(result: Result, out_dir: str) -> Result:
    """Write a result's three folders, then return it read back from them.

    Downstream use of the returned result reads the written files instead of
    recomputing the reconciliation.
    """
    schemas = {name: frame.schema for name, frame in result.tables().items()}
    paths = sink_results(result, out_dir)
    return read_result(result.matched.sparkSession, paths, schemas)


def publish(result: Result, job: str, out_dir: str | None = None) -> Result:
    """Write a job's three result folders and return the result read back from them.

    Without ``out_dir`` a fresh folder under the session's shared checkpoint
    folder is used; a session that names none is an error.
    """
    from tallymatch.workdir import new_run_dir

    return write_and_reload(result, out_dir or new_run_dir(result.matched.sparkSession, job))
