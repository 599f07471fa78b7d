"""Byte-level BPE token ids of whole texts, and the texts back from the ids.

A long text is cut into overlapping chunks, which Spark spreads over tasks.
Each chunk is split into pre-tokens on its own; where two neighbours agree on
a boundary inside their overlap, the text is cut for good.  Pre-tokens never
cross such a cut, so the pieces encode to the ids of the whole text.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallymatch.llm.staging import dealt, stage

# How texts split into pre-tokens, as published with the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LOOKAHEAD = 4  # characters after a boundary that the pattern may look at


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ids from a tiktoken rank file: Base64 and number, one pair a line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, Path(path).read_bytes().splitlines())}


def encode(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", pattern: str = SPLIT_PATTERN, chunk: int = 65_536) -> DataFrame:
    """Token ids of every text: ``row`` (a struct of the input's columns) and ``ids``.

    Control tokens aren't recognised: their strings are ordinary text.  A null
    text counts as empty and has no ids.  Texts over ``chunk`` characters are
    encoded in pieces by several tasks.  ``ranks`` is the vocabulary, whose
    size is fixed when it is made.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    keyed = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    schema = T.StructType([keyed.schema["row"], T.StructField("ids", T.ArrayType(T.IntegerType()))])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=shared.value, special_tokens={})
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                part = batch.slice(low, 1000)
                yield pa.RecordBatch.from_arrays([part["row"], _ids(encoder, part["text"].to_pylist())], names=["row", "ids"])

    size = F.coalesce(F.length("text"), F.lit(0))
    short = keyed.where(size <= chunk).mapInArrow(each, schema)
    return short.union(_encode_long(keyed.where(size > chunk), shared, pattern, chunk))


def _ids(encoder: tiktoken.Encoding, texts: list[str | None]) -> pa.ListArray:
    lists = [encoder.encode_ordinary(text or "") for text in texts]
    flat = np.fromiter((i for x in lists for i in x), np.int32, sum(map(len, lists)))
    return pa.ListArray.from_arrays(pa.array(np.fromiter(accumulate(map(len, lists), initial=0), np.int32)), pa.array(flat))


def _encode_long(keyed: DataFrame, shared, pattern: str, chunk: int) -> DataFrame:
    """Encode texts in pieces that start and end where overlapping chunks agree."""
    overlap = max(256, chunk // 16)
    named = keyed.withColumn("name", F.sha2("text", 256))
    texts = named.select("name", "text").dropDuplicates(["name"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, text in zip(batch["name"], batch["text"], strict=True):
                whole = text.as_py()
                for part, at in enumerate(range(0, len(whole), chunk)):
                    own = whole[at : at + chunk + overlap]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name.as_py()]), pa.array([part], pa.int32()), pa.array([at + chunk >= len(whole)]), pa.array([own])],
                        names=["name", "part", "last", "text"],
                    )

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pre_token = regex.compile(pattern)
        for batch in batches:
            heads, tails = [], []
            for text, last in zip(batch["text"].to_pylist(), batch["last"].to_pylist(), strict=True):
                ends = [m.end() for m in pre_token.finditer(text)]
                sure = len(text) if last else len(text) - LOOKAHEAD
                heads.append([0] + [e for e in ends if e <= min(overlap, sure)])
                # White space before a cut would split otherwise without the text after it.
                tails.append([e - chunk for e in ends if chunk <= e <= sure and not text[e - 1].isspace()])
            lists = [pa.array(x, pa.list_(pa.int32())) for x in (heads, tails)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *lists], names=[*batch.schema.names, "head", "tail"])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=shared.value, special_tokens={})
        for batch in batches:
            columns = (batch[c].to_pylist() for c in ("text", "low", "high"))
            texts = [text[low:high] for text, low, high in zip(*columns, strict=True)]
            yield pa.RecordBatch.from_arrays([batch["name"], batch["part"], _ids(encoder, texts)], names=["name", "part", "ids"])

    chunks = dealt(texts.mapInArrow(cut, "name string, part int, last boolean, text string"), "name", "part")
    parts = chunks.mapInArrow(split, "name string, part int, last boolean, text string, head array<int>, tail array<int>")
    order = Window.partitionBy("name").orderBy("part")
    before, after = F.lag("tail").over(order), F.lead("head").over(order)
    low = F.when(F.col("part") == 0, 0).otherwise(F.array_min(F.array_intersect(before, "head")))
    high = F.when(F.col("last"), F.length("text")).otherwise(F.array_min(F.array_intersect("tail", after)) + chunk)
    pieces = stage(parts.select("name", "part", "text", low.alias("low"), high.alias("high")), "pieces")
    uncut = pieces.where("low is null or high is null").select("name").distinct()  # an overlap without a common boundary
    whole = texts.join(uncut, "name").select("name", F.lit(0).alias("part"), "text", F.lit(0).alias("low"), F.length("text").alias("high"))
    agreed = pieces.join(uncut, "name", "left_anti").union(whole)
    encoded = dealt(agreed, "name", "part").mapInArrow(each, "name string, part int, ids array<int>")
    ids = F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("part", "ids"))), lambda piece: piece["ids"]))
    return named.join(encoded.groupBy("name").agg(ids.alias("ids")), "name").select("row", "ids")


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids_col: str = "ids", into: str = "decoded") -> DataFrame:
    """Add the bytes that a column of token ids stands for; null gives no bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = {rank: piece for piece, rank in shared.value.items()}.__getitem__
        for batch in batches:
            texts = [b"".join(map(token, ids.values.to_numpy().tolist())) if ids.is_valid else b"" for ids in batch[ids_col]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names=[*batch.schema.names, into])

    return encoded.mapInArrow(join, T.StructType([*encoded.schema.fields, T.StructField(into, T.BinaryType())]))
