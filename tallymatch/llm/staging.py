"""Intermediate tables shared by all executors, and identity of document rows."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession, label: str) -> str:
    """A fresh path under the session's ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder of its own;
    on a cluster the setting is required, as executors share no local disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tallymatch-"))
        root = spark.sparkContext.getCheckpointDir()
    return f"{root.rstrip('/')}/corpus/{label}-{uuid.uuid4().hex}"


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    Later steps then start from the written table: a lost executor repeats
    no earlier shuffle.
    """
    path = shared_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def identified(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """Rows with an identity, and the different documents among them.

    The first frame has ``row`` (a struct of all columns), ``doc``, ``copy``
    and ``text``; the second the last three, once for each document.  Rows
    equal in id and text are one document and get one result.  ``copy`` tells
    apart different texts under one id; where ids are unique it is 0 and
    costs nothing in shuffles.
    """
    repeated = docs.groupBy(id_col).count().where("count > 1").limit(1).count() > 0
    copy = F.coalesce(F.xxhash64(text_col), F.lit(0)) if repeated else F.lit(0).cast("long")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("doc"), copy.alias("copy"), F.col(text_col).alias("text"))
    unique = rows.select("doc", "copy", "text")
    return rows, unique.dropDuplicates(["doc", "copy"]) if repeated else unique


def same_document(left: DataFrame, right: DataFrame) -> Column:
    """Join condition on ``doc`` and ``copy``; a null id equals itself."""
    return left["doc"].eqNullSafe(right["doc"]) & (left["copy"] == right["copy"])


def dealt(df: DataFrame, *columns: str) -> DataFrame:
    """Deal rows by ``columns`` to as many partitions as the session sets for shuffles.

    The number is fixed: adaptive execution would otherwise merge partitions
    that are small in bytes but take long to compute.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)
