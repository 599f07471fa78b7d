"""Audit how far the sources of each language differ in their words.

A term's smoothed share of a source is set against its share of another
source, or of the whole language.  Shares are whole numbers, in billionths,
so all results are exact.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymatch.llm.staging import stage

UNIT = 1_000_000_000
WORD = 64  # terms of a block, one bit each
TERM = re.compile(rb"[A-Za-z\x80-\xff]+")
FLUSH = 1_000_000
MATRIX = 1 << 20  # cells compared at once
PIECE = 1 << 22


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences of each term, ``n``, and documents holding it, ``docs``, by ``lang`` and ``source``.

    A term is a run of letters A-Z and characters beyond ASCII; only A-Z are
    lower-cased.
    """

    def terms(text: bytes) -> Iterator[list[bytes]]:
        """All terms, in pieces so that a very long text takes little memory."""
        at = 0
        while at < len(text):
            end = at + PIECE
            while end < len(text) and TERM.match(text, end - 1, end):
                end += 1
            yield TERM.findall(text, at, end)
            at = end

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple, tuple[Counter, Counter]] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for (lang, source), (uses, held) in seen.items():
                columns = [pa.repeat(pa.scalar(x, pa.string()), len(uses)) for x in (lang, source)]
                columns += [pa.array(uses.keys(), pa.binary()).cast(pa.string()), pa.array(uses.values(), pa.int64()), pa.array(map(held.__getitem__, uses), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "n", "docs"])
            seen.clear()

        size = 0
        for batch in batches:
            for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text")), strict=True):
                uses, held = seen.setdefault((lang, source), (Counter(), Counter()))
                size -= len(uses)
                own: set[bytes] = set()
                for piece in terms(text.encode().lower()):
                    uses.update(piece)
                    own.update(piece)
                held.update(own)
                size += len(uses)
                if size > FLUSH:
                    yield from flush()
                    size = 0
        yield from flush()

    counted = docs.where("text != ''").mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term used ``n`` times among ``total`` uses of ``terms`` terms."""
    wide = F.call_function("div", F.lit(UNIT).cast("decimal(10,0)") * (n + 1).cast("decimal(19,0)"), (total + terms).cast("decimal(19,0)"))
    narrow = F.call_function("div", F.lit(UNIT).cast("long") * (n + 1), total + terms)
    return F.lit(1).cast("long") + F.when(n < 2**63 // UNIT - 1, narrow).otherwise(wide)


def distance(p: Column, q: Column) -> Column:
    """Square of the difference over ``q``, rounded down."""
    return F.call_function("div", (p - q) * (p - q), q)


def joint_distances(cells: DataFrame) -> DataFrame:
    """Distances of each two sources of a language over the terms that both use.

    ``cells`` has a row for each block of terms, source and count: the terms'
    ``bits``, the share ``p`` that the count means there, and ``zero``, the
    share of a count of 0.  The bitsets of two sources are intersected count
    by count, and each joint cell's size multiplies its distance.  ``both``
    counts the terms and ``value`` adds up their distances; ``first_zero``
    and ``second_zero`` are what these terms would add if the first, or the
    second, source didn't use them.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for lang, cells in zip(batch["lang"].to_pylist(), batch["cells"], strict=True):
                cells = cells.values
                names, source = np.unique(cells.field("source").to_numpy(zero_copy_only=False), return_inverse=True)
                bits, p, zero = (cells.field(c).to_numpy() for c in ("bits", "p", "zero"))
                bits = bits.view(np.uint64)
                step = max(1, MATRIX // len(bits))
                for low in range(0, len(bits), step):
                    joint = np.bitwise_count(bits[low : low + step, None] & bits[None, :])
                    a, b = np.nonzero(joint)
                    size, a = joint[a, b].astype(np.int64), a + low
                    pair = source[a] * len(names) + source[b]
                    by = np.argsort(pair, kind="stable")
                    a, b, size, pair = a[by], b[by], size[by], pair[by]
                    starts = np.flatnonzero(np.diff(pair, prepend=-1))
                    cells = (size, *(size * ((x - y) ** 2 // y) for x, y in ((p[a], p[b]), (zero[a], p[b]), (p[a], zero[b]))))
                    first, second = np.divmod(pair[starts], len(names))
                    sums = [np.add.reduceat(c, starts)[first != second] for c in cells]
                    rows.append((np.repeat(lang, len(sums[0])), names[first[first != second]], names[second[first != second]], *sums))
            columns = [np.concatenate(c) for c in zip(*rows, strict=True)] if rows else [()] * 7
            kinds = [pa.string()] * 3 + [pa.int64()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["lang", "source", "item", *SUMS])

    blocks = cells.groupBy("lang", "block").agg(F.collect_list(F.struct("source", "bits", "p", "zero")).alias("cells"))
    pairs = blocks.select("lang", "cells").mapInArrow(compare, "lang string, source string, item string, " + ", ".join(f"{c} long" for c in SUMS))
    return pairs.groupBy("lang", "source", "item").agg(*(F.sum(c).alias(c) for c in SUMS))


SUMS = ("both", "value", "first_zero", "second_zero")


def audit_sources(docs: DataFrame, least_docs: int = 3, most_terms: int = 200) -> DataFrame:
    """Compare the sources of each language with one another and with the whole language.

    ``docs`` has ``text``, ``lang`` and ``source``, of which null counts as
    empty; other columns are ignored.  Terms in fewer than ``least_docs``
    documents of a language are left out.  Returns ``lang, source, part, item,
    value, rank``: for part ``pair`` the other sources of the language, the
    most different first; for part ``term`` the ``most_terms`` terms that the
    source uses more than its language does.  Ties go to the smaller item.
    Repeated rows count as often as they occur.

    Terms are dealt out in blocks of 64, and a bitset for each source and
    count tells which of them occurred so often.  Terms that a source doesn't
    use follow from the totals.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    counts = stage(term_counts(docs), "terms")
    known = counts.groupBy("lang", "term").agg(F.sum("n").alias("all"), F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs)
    # Terms of like frequency share a block, so that few counts differ in it.
    place = F.monotonically_increasing_id()
    known = known.repartitionByRange("lang", F.desc("all"), "term").sortWithinPartitions("lang", F.desc("all"), "term")
    known = stage(known.select("lang", "term", "all", F.shiftright(place, 6).alias("block"), (place % WORD).cast("int").alias("bit")), "kept")
    langs = known.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("all").alias("lang_total"))
    used = stage(counts.select("lang", "source", "term", "n").join(known, ["lang", "term"]), "used")
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("distinct"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
    groups = stage(groups.withColumn("zero", F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms")))), "groups")

    cells = used.groupBy("lang", "block", "source", "n").agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit"))).alias("bits"))
    cells = stage(cells.join(groups, ["lang", "source"]).withColumn("p", share(F.col("n"), F.col("total"), F.col("terms"))), "cells")
    levels = cells.groupBy("lang", "source", "p").agg(F.sum(F.bit_count("bits")).alias("size"))

    other = groups.select("lang", F.col("source").alias("item"), F.col("zero").alias("item_zero"), F.col("distinct").alias("item_distinct"))
    pairs = groups.join(other, "lang").where("source != item")
    # What all terms of one source would add if the other didn't use them.
    alone = levels.join(other, "lang").groupBy("lang", "source", "item").agg(F.sum(F.col("size") * distance(F.col("p"), F.col("item_zero"))).alias("first_only"))
    zeros = groups.select("lang", F.col("source").alias("item"), "zero")
    absent = levels.withColumnRenamed("source", "source_").join(zeros, "lang").groupBy("lang", F.col("item").alias("source"), F.col("source_").alias("item")).agg(
        F.sum(F.col("size") * distance(F.col("zero"), F.col("p"))).alias("second_only")
    )
    keys = ["lang", "source", "item"]
    pairs = pairs.join(joint_distances(cells), keys, "left").join(alone, keys, "left").join(absent, keys, "left").na.fill(0, [*SUMS, "first_only", "second_only"])
    neither = (F.col("terms") - F.col("distinct") - F.col("item_distinct") + F.col("both")) * distance(F.col("zero"), F.col("item_zero"))
    value = F.col("value") + (F.col("first_only") - F.col("second_zero")) + (F.col("second_only") - F.col("first_zero")) + neither
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.when(F.col("terms") > 0, value).otherwise(0).alias("value"))

    shares = used.join(groups, ["lang", "source"]).withColumns(
        {"p": share(F.col("n"), F.col("total"), F.col("terms")), "q": share(F.col("all"), F.col("lang_total"), F.col("terms"))}
    )
    terms = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), distance(F.col("p"), F.col("q")).alias("value"))
    rank = F.expr("row_number() over (partition by lang, source order by value desc, item)")
    return pairs.withColumn("rank", rank).union(terms.withColumn("rank", rank).where(F.col("rank") <= most_terms))
