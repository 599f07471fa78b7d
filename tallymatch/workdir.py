"""Shared working folders for outputs and checkpoints.

On a cluster every executor must see these folders, so they hang off the
folder the session names in ``spark.checkpoint.dir``.  The library never
sets that setting; it fails clearly when it is missing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tallymatch.errors import ReconciliationError

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Folders this process staged with :func:`materialize`, for :func:`discard_staged`.
_STAGED: list[str] = []


def has_checkpoint_root(spark: SparkSession) -> bool:
    """Whether the session names a shared checkpoint folder."""
    return bool(spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ReconciliationError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh, unused folder path under the shared checkpoint folder."""
    return "/".join([checkpoint_root(spark), "tallymatch", *parts, uuid.uuid4().hex])


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under a fresh shared folder and return it read back.

    Used where one intermediate result feeds several joins: the plan above
    it is computed once, its lineage is cut (a lost executor recomputes
    nothing upstream), and readers get Parquet column pruning.  One job,
    unlike ``DataFrame.checkpoint``, which computes an unpersisted plan
    twice.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, "stage", label)
    df.write.mode("errorifexists").parquet(path)
    _STAGED.append(path)
    return spark.read.parquet(path)


def discard_staged(spark: SparkSession) -> int:
    """Delete the folders this process staged with :func:`materialize`; return how many.

    Call it once every result built on them has been written: frames read
    from a staged folder fail afterwards.  Nothing else is ever deleted.
    """
    paths = list(_STAGED)
    _STAGED.clear()
    return delete_own(spark, paths)


def delete_own(spark: SparkSession, paths: Iterable[str]) -> int:
    """Delete folders that the caller wrote itself in this run; return how many there were."""
    sc = spark.sparkContext
    conf = sc._jsc.hadoopConfiguration()
    deleted = 0
    for name in paths:
        path = sc._jvm.org.apache.hadoop.fs.Path(name)
        if path.getFileSystem(conf).delete(path, True):
            deleted += 1
    return deleted
