"""Prepare the table ``documents`` for training, stage by stage.

Each stage takes the session, the documents that the stage before it left, and
the folder of the other tables.  Its result is written as Parquet and read
again, so every stage starts from a finished table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymatch.llm import decontaminate, importance, minhash, suffix_dedup, tokens
from tallymatch.llm.staging import stage
from tallymatch.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents sampled for their likeness to those labelled good and not toxic.

    Null and empty texts stay, equal rows stay or go together, and without labels of both kinds all documents stay.
    """
    labels = read_table(spark, sf_dir, "labels")
    return importance.resample(docs, labels, "quality = 1 and toxic = 0").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, at a similarity of 80 percent.

    Null and empty texts are like nothing and all stay.
    """
    return minhash.one_of_each(docs, percent=80)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without strings of 100 bytes that stood earlier.

    Every document stays, whatever is left of its text; a null text becomes empty.
    """
    cut = suffix_dedup.remove_repeats(docs, as_text=True)
    row = F.col("row").withField("text", F.col("kept")).withField("n_chars", F.length("kept").cast("long"))
    return cut.select(row.alias("row")).select("row.*")


def cut_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages of the benchmark; every document stays, null texts as they are."""
    marked = decontaminate.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return decontaminate.without_leaks(marked).withColumn("n_chars", F.length("text").cast("long"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text, and whether decoding them gives the text again; null and empty texts have no ids."""
    ranks = tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    decoded = tokens.decode(tokens.encode(docs, ranks), ranks)
    same = F.col("decoded") == F.coalesce(F.col("row.text"), F.lit("")).cast("binary")
    return decoded.select("row.doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), same.alias("restored"))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("repeated strings", cut_repeats),
    ("benchmark passages", cut_benchmark),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the token ids of what is left."""
    docs = read_table(spark, sf_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
