"""Suggest which payable an unmatched payout belongs to.

Names are typed by hand at the bank, so a payout often fails to match for a
misspelt beneficiary.  The payable meant has the same amount and a similar name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymatch.functions.money import parse_amount
from tallymatch.functions.names import fold_name
from tallymatch.operators.reasons import UNMATCHED
from tallymatch.plans import payouts
from tallymatch.result import REASON
from tallymatch.sources.tables import read_table
from tallymatch.workdir import materialize

# Names of one amount are searched in blocks of about this many.
BLOCK_NAMES = 256


def most_similar(asked: DataFrame, known: DataFrame, block_names: int = BLOCK_NAMES) -> DataFrame:
    """For each row of ``asked`` the names in ``known`` of equal ``amount`` with the fewest ``edits``, all on a tie.

    Both have the columns ``name, amount``; ``asked`` may have more and holds
    no row twice.  Adds ``suggested_name`` and ``edits``, NULL where nothing
    has that amount or the row has no name.  Case, outer spaces and Unicode
    form don't count as edits.

    Names that are equal but for these are found by a join.  Only the others
    are compared one by one: each goes to the blocks of names that share its
    amount, and each block answers with its best names alone.
    """
    asked = materialize(asked.withColumns({"folded": fold_name("name"), "asked_id": F.monotonically_increasing_id()}), "asked")
    known = materialize(known.select("amount", F.col("name").alias("suggested_name"), fold_name("name").alias("folded")).dropna().distinct(), "known")

    same = known.groupBy("amount", "folded").agg(F.collect_list("suggested_name").alias("names"))
    equal = asked.join(same, ["amount", "folded"]).select("asked_id", F.lit(0).alias("edits"), "names")

    per_amount = known.groupBy("amount").agg(F.ceil(F.count("*") / block_names).alias("n_blocks"))
    entry = F.struct("folded", "suggested_name")
    block = F.pmod(F.xxhash64("suggested_name"), "n_blocks").alias("block")
    blocks = known.join(per_amount, "amount").groupBy("amount", block).agg(F.collect_list(entry).alias("entries"))
    others = asked.join(same, ["amount", "folded"], "left_anti").where("folded is not null")
    rated = others.join(blocks, "amount").select(
        "asked_id", F.transform("entries", lambda e: F.struct(F.levenshtein("folded", e["folded"]).alias("edits"), e["suggested_name"].alias("name"))).alias("rated")
    )
    best = rated.withColumn("edits", F.array_min("rated")["edits"]).select(
        "asked_id", "edits", F.transform(F.filter("rated", lambda r: r["edits"] == F.col("edits")), lambda r: r["name"]).alias("names")
    )
    fewest = F.min("edits").over(Window.partitionBy("asked_id"))
    best = best.withColumn("fewest", fewest).where("edits = fewest").drop("fewest")

    found = equal.unionByName(best).select("asked_id", "edits", F.explode("names").alias("suggested_name"))
    return asked.join(found, "asked_id", "left").drop("asked_id", "folded")


def suggest_payout_partners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unmatched payout with the unmatched payables of the same amount whose names are most similar."""
    result = payouts.reconcile_payouts(*(read_table(spark, tables_dir, t) for t in (payouts.PAYOUTS, payouts.PAYABLES)))
    paid, owed = (side.where(F.col(REASON) == UNMATCHED) for side in (result.unmatched_left, result.unmatched_right))
    text = F.col(payouts.AMOUNT)
    asked = paid.select(F.col(payouts.NAME).alias("name"), text.alias("AMOUNT_TEXT"), parse_amount(text).alias("amount"))
    known = owed.select(F.col(payouts.NAME).alias("name"), text.alias("amount"))
    return most_similar(asked, known).select(F.col("name").alias(payouts.NAME), "AMOUNT_TEXT", "suggested_name", "edits")
