"""Select documents that resemble a target text, by importance resampling.

Hashed n-gram models of the target and of the raw text give every document a
weight, the ratio of its probabilities under the two.  Documents are then
sampled without replacement in proportion to a power of their weights: the
``k`` largest of log weight plus Gumbel noise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallymatch.llm.staging import stage
from tallymatch.llm.textbuf import WORDS, Words, blocks

BUCKET_BITS = 18
PRIOR = 5.0  # documents that each bucket has beforehand in either model
CLEAR = 3.0  # log ratios of fewer standard errors are noise and count as 0
USUAL = 400  # different words of the text length that weights are scaled to

KINDS = WORDS.copy()  # punctuation is a kind of its own
KINDS[33:48] = KINDS[58:65] = KINDS[91:97] = KINDS[123:127] = 2


def ngram_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of each different word or run of punctuation, and of 4-grams of one word."""
    words = Words(data, offsets, KINDS, lower=True)
    h = words.hashes()
    same = (h[1:] == h[:-1]) & (words.row[1:] == words.row[:-1])
    again = np.flatnonzero(same[2:] & same[1:-1] & same[:-2])
    rows = np.concatenate([words.row, words.row[again]]).astype(np.int64)
    buckets = np.concatenate([(h >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), np.zeros(len(again), np.int64)])
    both = np.unique(rows << BUCKET_BITS | buckets)
    return both >> BUCKET_BITS, both & ((1 << BUCKET_BITS) - 1)


def log_ratios(raw: np.ndarray, target: np.ndarray, raw_docs: int, target_docs: int) -> np.ndarray:
    """Log of each bucket's share of target documents over its share of raw ones."""
    expected = raw * (target_docs / max(raw_docs, 1)) + PRIOR
    ratio = np.log((target + PRIOR) / expected)
    return np.where(np.abs(ratio) * np.sqrt(expected) < CLEAR, 0.0, ratio)


def log_weights(docs: DataFrame, sample: DataFrame, id_col: str, text_col: str, most_labels: int) -> tuple[DataFrame, float]:
    """Every document's log weight, and the weight that best parts the sample's classes.

    The sum over a text's words spreads with the root of their number, by which
    it is scaled: long texts don't stray further from 0 by chance.
    """
    chosen = sample.select(F.xxhash64("id").alias("id"), "target").orderBy("id", "target").limit(most_labels).toPandas()
    chosen = chosen.drop_duplicates("id")
    known = docs.sparkSession.sparkContext.broadcast((chosen["id"].to_numpy(np.int64), chosen["target"].to_numpy(bool)))
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64(id_col).alias("id"), F.col(text_col).alias("text"))

    def labels_of(ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, (names, target) = ids.to_numpy(), known.value
        if not len(names):
            return np.zeros(len(ids), bool), np.zeros(len(ids), bool)
        place = np.minimum(np.searchsorted(names, ids), len(names) - 1)
        found = names[place] == ids
        return found, found & target[place]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = (np.zeros((1 << BUCKET_BITS) + 1, np.int64) for _ in range(2))  # the last counts documents
        for batch in batches:
            _, wanted = labels_of(batch["id"])
            raw[-1] += len(wanted)
            target[-1] += wanted.sum()
            for row, data, offsets in blocks(batch["text"]):
                rows, buckets = ngram_buckets(data, offsets)
                raw += np.bincount(buckets, minlength=len(raw))
                target += np.bincount(buckets[wanted[rows + row]], minlength=len(raw))
        some = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(raw[some]), pa.array(target[some])], names=["bucket", "raw", "target"])

    counted = keyed.select("id", "text").mapInArrow(count, "bucket long, raw long, target long")
    counts = counted.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas()
    raw, target = (np.zeros((1 << BUCKET_BITS) + 1) for _ in range(2))
    raw[counts["bucket"]], target[counts["bucket"]] = counts["raw"], counts["target"]
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(raw[:-1], target[:-1], raw[-1], target[-1]))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = np.zeros(batch.num_rows)
            for row, data, offsets in blocks(batch["text"]):
                rows, buckets = ngram_buckets(data, offsets)
                size = np.maximum(np.bincount(rows, minlength=len(offsets) - 1), 1)
                weights[row : row + len(size)] = np.bincount(rows, ratios.value[buckets], len(size)) * np.sqrt(USUAL / size)
            found, wanted = labels_of(batch["id"])
            kind = np.where(found, wanted.astype(np.int32), -1).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch["row"], batch["id"], pa.array(weights), pa.array(kind)], names=["row", "id", "log_weight", "label"])

    schema = T.StructType([keyed.schema["row"], keyed.schema["id"]]).add("log_weight", T.DoubleType()).add("label", T.IntegerType())
    weighed = stage(keyed.mapInArrow(weigh, schema), "weights")
    return weighed, _best_cut(weighed)


def _best_cut(weighed: DataFrame) -> float:
    """The weight, to a tenth, at which most labelled documents are decided rightly."""
    bins = weighed.where("label >= 0").groupBy(F.greatest(F.floor(F.col("log_weight") * 10), F.lit(-1000)).alias("bin"), "label").count().toPandas()
    table = bins.pivot_table(index="bin", columns="label", values="count", fill_value=0).reindex(columns=[0, 1], fill_value=0)
    if not table[0].sum() or not table[1].sum():
        return float("-inf")
    below = table.cumsum() - table
    return float((below[0] - below[1]).idxmax()) / 10


def largest(keys: DataFrame, column: str, count: int) -> float:
    """The ``count``-th largest value of ``column``, found by counting in ever finer bins."""
    low, high = keys.agg(F.min(column), F.max(column)).first()
    above = 0
    while low is not None and low < high:
        step = (high - low) / 1000
        inside = keys.where(F.col(column).between(low, high))
        bins = inside.groupBy(F.least(F.floor((F.col(column) - low) / step), F.lit(999)).alias("bin"))
        for row in bins.agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).orderBy(F.desc("bin")).collect():
            if above + row["n"] >= count:
                low, high = row["low"], row["high"]
                break
            above += row["n"]
        if above + row["n"] == count:
            return low
    return low if low is not None else float("-inf")


def resample(
    docs: DataFrame, labels: DataFrame, target: str, id_col: str = "doc_id", text_col: str = "text",
    keep: int | None = None, temperature: float = 0.05, most_labels: int = 200_000, seed: int = 1,
) -> DataFrame:
    """Sample the documents that resemble labelled target documents.

    ``labels`` has ``id_col``; ``target``, an SQL condition on it, picks the
    target documents, and all documents are the raw text.  The target's model
    is fitted on ``most_labels`` labels at most, chosen by a hash of the id;
    all documents are weighed.  ``keep`` documents are sampled; by default as many
    as weigh more than what best parts target and other labelled documents.
    A low ``temperature`` follows the weights closely, a high one is more even.

    Returns ``row`` (a struct of the input's columns) and ``log_weight`` of
    the documents sampled.  Labels with null ids or conditions are ignored, of
    several for one id one counts.  Null and empty texts weigh 1.  Equal rows
    have equal noise and stay or go together.  Without labels of both kinds,
    and without ``keep``, all documents stay.
    """
    sample = labels.select(F.col(id_col).alias("id"), F.expr(target).alias("target")).where("id is not null and target is not null")
    weighed, cut = log_weights(docs, sample, id_col, text_col, most_labels)
    wanted = weighed.where(F.col("log_weight") >= cut).count() if keep is None else keep
    even = (F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(2**52)) + 0.5) / 2.0**52
    keyed = weighed.withColumn("key", F.col("log_weight") / temperature - F.log(-F.log(even)))
    return keyed.where(F.col("key") >= largest(keyed, "key", wanted)).select("row", "log_weight") if wanted else keyed.where("false").select("row", "log_weight")
