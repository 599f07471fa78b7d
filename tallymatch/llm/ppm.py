"""Score texts by prediction by partial matching over bytes.

A trie of byte contexts is counted over the training texts.  A byte is
predicted in its longest known context; if it never followed there, the model
pays for an escape and tries the next shorter context, without the bytes that
the longer one has ruled out.  Each different byte seen in a context gives half
a count to its escape.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallymatch.llm.staging import stage
from tallymatch.llm.textbuf import Words, blocks

EDGE = 255  # stands before and after each text; no byte of UTF-8
SHARED = 3  # bytes at the end of a context by which grams are grouped
_EMPTY = np.uint64(2**64 - 1)


class Table:
    """Numbers of 64-bit keys, found by hashing."""

    def __init__(self, keys: np.ndarray):
        self.shift = np.uint64(64 - max(4, int(2 * len(keys)).bit_length()))
        size = 1 << (64 - int(self.shift))
        self.keys, self.numbers = np.full(size, _EMPTY), np.full(size, -1, np.int32)
        left = np.arange(len(keys))
        slot = self._slots(keys)
        while len(left):
            free = self.keys[slot] == _EMPTY
            self.keys[slot[free]] = keys[left[free]]
            placed = free & (self.keys[slot] == keys[left])
            self.numbers[slot[placed]] = left[placed]
            left, slot = left[~placed], (slot[~placed] + 1) & (size - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or -1."""
        slot = self._slots(keys)
        held = self.keys[slot]
        out = np.where(held == keys, self.numbers[slot], -1)
        left = np.flatnonzero((held != keys) & (held != _EMPTY))
        slot = slot[left]
        while len(left):
            slot = (slot + 1) & (len(self.keys) - 1)
            held = self.keys[slot]
            hit = held == keys[left]
            out[left[hit]] = self.numbers[slot[hit]]
            more = ~hit & (held != _EMPTY)
            left, slot = left[more], slot[more]
        return out


@dataclass
class Level:
    """Contexts of one length, and the bytes that followed them.

    All values are decimal logarithms.  ``total`` and ``escape`` hold for a
    context of the next longer length that escaped to this one.
    """

    grams: Table
    count: np.ndarray
    whole: np.ndarray
    contexts: Table
    first_escape: np.ndarray
    total: np.ndarray
    escape: np.ndarray


def trie(counts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[list[Level], float]:
    """Levels from grams (context and next byte) and their counts, shortest first; and the cost of an unseen byte."""
    levels: list[Level] = []
    shorter = None
    for grams, n in counts:
        order = np.argsort(grams)
        grams, n = grams[order], n[order].astype(np.float64)
        contexts, first = np.unique(grams >> np.uint64(8), return_index=True)
        kinds = np.diff(np.append(first, len(grams)))
        total = np.add.reduceat(n, first) if len(first) else np.zeros(0)
        here = Table(grams)
        left_total, left_kinds = np.zeros(len(contexts)), np.zeros(len(contexts))
        if shorter is not None and len(grams):
            table, before, names, sums, sizes = shorter
            low = np.uint64((1 << 8 * len(levels)) - 1)
            seen = before[table.find(grams & low)]
            parent = names.find(contexts & (low >> np.uint64(8)))
            left_total = sums[parent] - np.add.reduceat(seen, first)
            left_kinds = sizes[parent] - kinds
        with np.errstate(divide="ignore", invalid="ignore"):
            some = left_kinds > 0
            log_total = np.where(some, np.log10(left_total), 0.0)
            escape = np.where(some, np.log10(left_kinds / 2) - log_total, 0.0)
        seen_log = np.log10(n - 0.5).astype(np.float32)
        whole = seen_log - np.repeat(np.log10(total), kinds).astype(np.float32)
        names = Table(contexts)
        levels.append(Level(here, seen_log, whole, names, np.log10(kinds / 2) - np.log10(total), log_total, escape))
        shorter = here, n, names, total, kinds
    root = shorter and len(counts[0][0]) or 0
    return levels, -float(np.log10(max(1, 256 - root)))


def _predicted(levels: list[Level], unseen: float, keys: np.ndarray) -> np.ndarray:
    """Decimal log probability of each gram's last byte after the bytes before it."""
    out = np.zeros(len(keys))
    left, gram = np.arange(len(keys)), keys
    total = escape = np.full(len(keys), np.nan)  # set once a longer context has escaped
    for size in range(len(levels), 0, -1):
        level = levels[size - 1]
        gram = gram & np.uint64((1 << 8 * size) - 1)
        found = level.grams.find(gram)
        hit = found >= 0
        free = np.isnan(total)
        out[left[hit]] += np.where(free[hit], level.whole[found[hit]], level.count[found[hit]] - total[hit])
        left, gram, free, total, escape = left[~hit], gram[~hit], free[~hit], total[~hit], escape[~hit]
        context = level.contexts.find(gram >> np.uint64(8))
        known = context >= 0
        out[left[known]] += np.where(free[known], level.first_escape[context[known]], escape[known])
        total, escape = np.where(known, level.total[context], np.nan), np.where(known, level.escape[context], np.nan)
    out[left] += unseen
    return out


def grams(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The last ``size`` bytes up to each byte and the end of every text, and where each text's begin."""
    lengths = np.diff(offsets)
    first = offsets + np.arange(len(offsets))
    buffer = np.full(size - 1 + first[-1], EDGE, np.uint8)
    inside = np.ones(first[-1], bool)
    inside[first[1:] - 1] = False
    buffer[size - 1 :][inside] = data
    keys = np.zeros(first[-1], np.uint64)
    for i in range(size):
        keys = keys << np.uint64(8) | buffer[i : i + first[-1]]
    # What stands before a text isn't its context.
    for i in range(size - 1):
        starts = first[:-1][lengths >= i] + i
        keys[starts] |= np.uint64(((1 << 8 * (size - 1 - i)) - 1) << 8 * (i + 1))
    return keys, first


def train(docs: DataFrame, text_col: str = "text", order: int = 5) -> tuple[DataFrame, int]:
    """Count what follows contexts of ``order`` bytes, 6 at most, over all of ``docs``.

    The model is the table of all grams (context and next byte) with their
    counts, and the length of a gram.  It grows with the texts.
    """
    size = order + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (block for batch in batches for block in blocks(batch["text"], 1 << 21))
        counts = (np.unique(grams(data, offsets, size)[0], return_counts=True) for _, data, offsets in texts)
        yield from _summed_batches(counts, "gram", "n")

    counted = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "gram long, n long")
    return stage(counted.groupBy("gram").agg(F.sum("n").alias("n")), "grams"), size


def chances(counts: DataFrame, size: int, asked: DataFrame) -> DataFrame:
    """``gram`` and ``chance``, the decimal log probability of its last byte, for each different gram of ``asked``.

    Grams whose contexts end in the same ``SHARED`` bytes meet in one group,
    which holds all that is known of their longer contexts.  Counts of shorter
    grams, whose number is bounded by their length, are sent to every task.
    """
    spark = counts.sparkSession
    ends = counts.groupBy(F.col("gram").bitwiseAND(F.lit((1 << 8 * min(SHARED, size)) - 1)).alias("gram")).agg(F.sum("n").alias("n")).toArrow()
    short = spark.sparkContext.broadcast((ends["gram"].to_numpy().view(np.uint64), ends["n"].to_numpy()))
    groups = max(int(spark.conf.get("spark.sql.shuffle.partitions")), counts.count() // 1_000_000)

    def predict(table: pa.Table) -> pa.Table:
        keys, n = table["gram"].to_numpy().view(np.uint64), table["n"].to_numpy()
        known = n > 0
        longer = _by_length(keys[known], n[known], size, SHARED + 1)
        levels, unseen = trie(_by_length(*short.value, min(SHARED, size), 1) + longer)
        wanted = keys[~known]
        return pa.table({"gram": wanted.view(np.int64), "chance": _predicted(levels, unseen, wanted)})

    rows = counts.select("gram", "n").union(asked.select("gram").distinct().withColumn("n", F.lit(0).cast("long")))
    shared = F.shiftright("gram", 8).bitwiseAND(F.lit((1 << 8 * SHARED) - 1))
    return rows.groupBy(F.pmod(F.xxhash64(shared), F.lit(groups)).alias("group")).applyInArrow(predict, "gram long, chance double")


def log_probabilities(counts: DataFrame, size: int, keys: np.ndarray) -> np.ndarray:
    """Decimal log probability of each gram's last byte after the bytes before it, for a few grams."""
    asked = counts.sparkSession.createDataFrame([(int(k),) for k in keys], "gram long")
    found = {row["gram"]: row["chance"] for row in chances(counts, size, asked).collect()}
    return np.array([found[int(k)] for k in keys])


def _by_length(keys: np.ndarray, n: np.ndarray, longest: int, shortest: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Counts of the grams' ends of each length, shortest first."""
    out = []
    for length in range(longest, shortest - 1, -1):
        keys, place = np.unique(keys & np.uint64((1 << 8 * length) - 1), return_inverse=True)
        n = np.bincount(place, n, len(keys)).astype(np.int64)
        out.append((keys, n))
    return out[::-1]


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    if len(parts) == 1:
        return parts[0]
    keys, place = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(place, np.concatenate([n for _, n in parts])).astype(np.int64)


def _summed_batches(parts: Iterator[tuple[np.ndarray, np.ndarray]], key: str, number: str, most: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Add up counts of equal keys while about ``most`` keys are held; a key may come more than once."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for part in parts:
        held.append(part)
        if sum(len(k) for k, _ in held) > most:
            held = [_summed(held)]
            if len(held[0][0]) > most // 2:
                yield from _batches(*held.pop(), key, number)
    if held:
        yield from _batches(*_summed(held), key, number)


def _batches(keys: np.ndarray, n: np.ndarray, key: str, number: str) -> Iterator[pa.RecordBatch]:
    for low in range(0, len(keys), 100_000):
        part = slice(low, low + 100_000)
        yield pa.RecordBatch.from_arrays([pa.array(keys[part].view(np.int64)), pa.array(n[part])], names=[key, number])


def _least_count(counts: DataFrame, column: str, most: int) -> int:
    """A count that at most ``most`` rows reach."""
    sizes = counts.groupBy(F.floor(F.log2(column) * 8).alias("size")).agg(F.count("*").alias("rows"), F.min(column).alias("least")).orderBy(F.desc("size")).collect()
    above, least = 0, 2**62
    for row in sizes:
        above += row["rows"]
        if above > most:
            break
        least = row["least"]
    return least


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    edges = np.concatenate([[0], np.cumsum([len(x) for x in values])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(edges), pa.array(np.concatenate(values) if values else np.zeros(0, np.int64)))


def partial_scores(docs: DataFrame, model: tuple[DataFrame, int], text_col: str = "text", frequent: int = 1_000_000) -> tuple[DataFrame, DataFrame]:
    """Each text's decimal log probability in two parts, to be added up by ``number``.

    The first frame has ``row`` (a struct of the input's columns), ``number``
    and ``common``, the part of the ``frequent`` most common grams, which are
    sent to every task.  The second has ``number`` and ``others``, the part of
    all other grams, looked up by a join; texts without any are missing there.
    """
    counts, size = model
    total = F.sum("n").over(Window.partitionBy(F.shiftright("gram", 8)))
    chance = F.log10(F.col("n") - 0.5) - F.log10(total)
    common = counts.select("gram", "n", chance.alias("chance")).where(F.col("n") >= _least_count(counts, "n", frequent)).select("gram", "chance").toArrow()
    known = docs.sparkSession.sparkContext.broadcast((common["gram"].to_numpy().view(np.uint64), common["chance"].to_numpy()))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, logs = known.value
        table, logs = Table(keys), np.append(logs, 0.0)
        for batch in batches:
            sums = np.zeros(batch.num_rows)
            rare: list[np.ndarray] = []
            for row, data, offsets in blocks(batch["text"]):
                own, first = grams(data, offsets, size)
                found = table.find(own)
                sums[row : row + len(offsets) - 1] = np.add.reduceat(logs[found], first[:-1])
                left = np.flatnonzero(found < 0)
                rare += np.split(own[left].view(np.int64), np.searchsorted(left, first[1:-1]))
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(sums), _lists(rare)], names=["row", "common", "rare"])

    keyed = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    schema = T.StructType([keyed.schema["row"], T.StructField("common", T.DoubleType()), T.StructField("rare", T.ArrayType(T.LongType()))])
    looked = stage(keyed.mapInArrow(look_up, schema).withColumn("number", F.monotonically_increasing_id()), "scores")
    rare = looked.select("number", F.explode("rare").alias("gram"))
    others = rare.join(chances(counts, size, rare), "gram").groupBy("number").agg(F.sum("chance").alias("others"))
    return looked.drop("rare"), others


def score(docs: DataFrame, model: tuple[DataFrame, int], text_col: str = "text", frequent: int = 1_000_000) -> DataFrame:
    """Add ``score``, each text's decimal log probability, its end included, to ``row``, a struct of the input's columns.

    A null text is scored as an empty one.
    """
    looked, others = partial_scores(docs, model, text_col, frequent)
    return looked.join(others, "number", "left").select("row", (F.col("common") + F.coalesce("others", F.lit(0.0))).alias("score"))


def word_scores(docs: DataFrame, training: str, text_col: str = "text", frequent: int = 200_000) -> DataFrame:
    """Score texts by single words, as a baseline.

    Words stand between ASCII white space, A-Z lower-cased, and each text ends
    with one more token.  With ``c`` the count of a token in the rows that meet
    ``training``, ``N`` of all and ``V`` of different ones, a token's
    probability is ``(c + 1) / (N + V + 1)``.  Returns ``row`` (a struct of the
    columns other than the text), ``trained``, ``n_tokens``, ``n_known``,
    ``train_tokens`` and ``base_score``.

    Counts of the ``frequent`` most common tokens are sent to every task; rarer
    ones are looked up by a join.
    """
    end = np.uint64(0x5851F42D4C957F2D)
    keyed = docs.select(F.struct(*(c for c in docs.columns if c != text_col)).alias("row"), F.expr(training).alias("trained"), F.col(text_col).alias("text"))

    def tokens(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for row, data, offsets in blocks(batch["text"], 1 << 20):
            words = Words(data, offsets, lower=True)
            count = len(offsets) - 1
            yield row, np.concatenate([words.hashes(), np.full(count, end)]), np.concatenate([words.row, np.arange(count)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = (np.unique(h, return_counts=True) for batch in batches for _, h, _ in tokens(batch))
        yield from _summed_batches(counts, "token", "c")

    vocabulary = stage(keyed.where("trained").select("text").mapInArrow(count, "token long, c long").groupBy("token").agg(F.sum("c").alias("c")), "words")
    total, kinds = vocabulary.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    least = _least_count(vocabulary, "c", frequent)
    common = vocabulary.where(F.col("c") >= least).toArrow()
    known = docs.sparkSession.sparkContext.broadcast((common["token"].to_numpy().view(np.uint64), common["c"].to_numpy()))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = known.value
        table = Table(keys)
        logs = np.append(np.log10(counts + 1.0), 0.0)
        for batch in batches:
            sizes, hits, sums = (np.zeros(batch.num_rows) for _ in range(3))
            rare: list[np.ndarray] = []
            for row, hashes, rows in tokens(batch):
                found = table.find(hashes)
                size = int(rows.max()) + 1
                own = slice(row, row + size)
                sizes[own] = np.bincount(rows, minlength=size)
                hits[own] = np.bincount(rows[found >= 0], minlength=size)
                sums[own] = np.bincount(rows, logs[found], size)
                left = np.flatnonzero(found < 0)
                left = left[np.argsort(rows[left], kind="stable")]
                rare += np.split(hashes[left].view(np.int64), np.searchsorted(rows[left], np.arange(1, size)))
            numbers = [pa.array(x.astype(np.int64)) for x in (sizes, hits)]
            yield pa.RecordBatch.from_arrays([batch["row"], batch["trained"], *numbers, pa.array(sums), _lists(rare)], names=["row", "trained", "n_tokens", "hits", "sums", "rare"])

    fields = [keyed.schema["row"], keyed.schema["trained"], *(T.StructField(c, T.LongType()) for c in ("n_tokens", "hits"))]
    schema = T.StructType([*fields, T.StructField("sums", T.DoubleType()), T.StructField("rare", T.ArrayType(T.LongType()))])
    looked = stage(keyed.mapInArrow(look_up, schema).withColumn("number", F.monotonically_increasing_id()), "tokens")
    rare = looked.select("number", F.explode("rare").alias("token")).join(vocabulary.where(F.col("c") < least), "token")
    rest = rare.groupBy("number").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("c") + 1)).alias("logs"))
    joined = looked.drop("rare").join(rest, "number", "left")
    base = F.col("sums") + F.coalesce("logs", F.lit(0.0)) - F.col("n_tokens") * float(np.log10(total + kinds + 1))
    return joined.select(
        "row", "trained", "n_tokens", (F.col("hits") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score")
    )
