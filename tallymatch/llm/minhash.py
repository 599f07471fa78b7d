"""Find groups of near-duplicate documents by MinHash.

Documents are sets of word shingles.  Many universal hash functions give each
set a signature of minima; equal bands of two signatures make a candidate.
Candidates are confirmed on the full sets, and the links confirmed are joined
to components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymatch.llm.components import connected_components
from tallymatch.llm.staging import dealt, identified, same_document, stage
from tallymatch.llm.textbuf import Words, blocks, mixed

BANDS, ROWS = 24, 5
BLOCK = 1 << 19
_rng = np.random.Generator(np.random.PCG64(5))
_TIMES = _rng.integers(0, 2**31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_PLUS = _rng.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)
_FOLD = np.uint64(0x9E3779B97F4A7C15)

NODE = "struct<missing:boolean,doc:bigint,copy:bigint>"
SKETCH = "doc long, copy long, shingles long, sum long, mix long, bands array<long>, signature binary"


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the different shingles of each text, and where each text's begin.

    A text of fewer than ``size`` words, but not none, is one shingle.
    """
    words = Words(data, offsets, lower=True)
    h = words.hashes()
    runs = h.copy()
    for i in range(1, size):
        runs = runs[: len(h) - i] * _FOLD + h[i:] if len(h) > i else runs[:0]
    sets = []
    for low, high in zip(words.first[:-1], words.first[1:], strict=True):
        if high - low >= size:
            sets.append(np.unique(runs[low : high - size + 1]))
        else:
            whole = np.uint64(high - low)
            for x in h[low:high]:
                whole = np.uint64((int(whole) * int(_FOLD) + int(x)) % 2**64)
            sets.append(np.array([whole] if high > low else [], np.uint64))
    first = np.concatenate([[0], np.cumsum([len(x) for x in sets])]).astype(np.int64)
    return mixed(np.concatenate(sets)), first


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """Size, identity, bands and signature of every document's set."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in blocks(batch["text"], BLOCK):
                hashes, first = shingle_sets(data, offsets, size)
                count = np.diff(first)
                some = count > 0
                starts = first[:-1][some]
                short = (hashes >> np.uint64(32)).astype(np.uint32)
                minima = np.zeros((len(count), BANDS * ROWS), np.uint32)
                sums, mixes = np.zeros(len(count), np.uint64), np.zeros(len(count), np.uint64)
                if len(starts):
                    for i in range(BANDS * ROWS):
                        minima[some, i] = np.minimum.reduceat(short * _TIMES[i] + _PLUS[i], starts)
                    sums[some] = np.add.reduceat(hashes, starts)
                    mixes[some] = np.add.reduceat(mixed(hashes + _FOLD), starts)
                bands = np.zeros((len(count), BANDS), np.uint64)
                for i in range(ROWS):
                    bands = mixed(bands * _FOLD + minima[:, i::ROWS] + np.arange(BANDS, dtype=np.uint64))
                own = batch.slice(row, len(count))
                edges = pa.array(np.arange(0, (len(count) + 1) * BANDS, BANDS, dtype=np.int32))
                signature = np.ascontiguousarray(minima.astype(np.uint16))
                yield pa.RecordBatch.from_arrays(
                    [own["doc"], own["copy"], pa.array(count), pa.array(sums.view(np.int64)), pa.array(mixes.view(np.int64))]
                    + [pa.ListArray.from_arrays(edges, pa.array(bands.reshape(-1).view(np.int64))), pa.array([x.tobytes() for x in signature], pa.binary())],
                    names=["doc", "copy", "shingles", "sum", "mix", "bands", "signature"],
                )

    return docs.mapInArrow(sketch, SKETCH)


def confirmed(pairs: DataFrame, docs: DataFrame, size: int, percent: int, most: int = 5000) -> DataFrame:
    """The pairs ``u``, ``v`` whose full sets are similar enough.

    All pairs of one ``u`` are checked together, but no more than about
    ``most`` by one task; ``u`` is then sent to several.
    """
    parts = pairs.groupBy("u").agg(F.ceil(F.count("*") / most).cast("int").alias("parts"))
    hubs = parts.select(F.col("u").alias("node"), "u", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(False).alias("member"))
    members = pairs.join(parts, "u").select(F.col("v").alias("node"), "u", F.pmod(F.xxhash64("v"), "parts").cast("int").alias("part"), F.lit(True).alias("member"))
    roles = hubs.union(members).groupBy("node").agg(F.collect_list(F.struct("u", "part", "member")).alias("roles")).select("node.doc", "node.copy", "node", "roles")
    texts = roles.join(docs, same_document(roles, docs)).select("node", F.explode("roles").alias("role"), "text").select("role.*", "node", "text")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub = np.zeros(0, np.uint64)
        for batch in batches:
            right = np.zeros(batch.num_rows, bool)
            member = batch["member"].to_pylist()
            for row, data, offsets in blocks(batch["text"], BLOCK):
                hashes, first = shingle_sets(data, offsets, size)
                for i in range(len(first) - 1):
                    own = np.sort(hashes[first[i] : first[i + 1]])
                    if not member[row + i]:
                        hub = own
                        continue
                    found = np.searchsorted(hub, own)
                    common = int(np.count_nonzero(hub[np.minimum(found, len(hub) - 1)] == own))
                    right[row + i] = 100 * common >= percent * (len(hub) + len(own) - common)
            rows = pa.array(np.flatnonzero(right))
            yield pa.RecordBatch.from_arrays([batch["u"].take(rows), batch["node"].take(rows)], names=["u", "v"])

    order = dealt(texts, "u", "part").sortWithinPartitions("u", "part", "member")
    return order.mapInArrow(check, f"u {NODE}, v {NODE}")


def first_of_band(members: DataFrame) -> DataFrame:
    """Pair every node with the least node in its band."""

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, hub = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            bands = batch["band"].to_numpy()
            begins = np.concatenate([[bands[0] != last], bands[1:] != bands[:-1]])
            nodes = pa.chunked_array([hub, batch["node"]] if hub is not None else [batch["node"]]).combine_chunks()
            shift = 0 if hub is None else 1
            of = np.maximum.accumulate(np.where(begins, np.arange(len(bands)) + shift, 0))
            rows = np.flatnonzero(~begins)
            yield pa.RecordBatch.from_arrays([nodes.take(pa.array(of[rows])), batch["node"].take(pa.array(rows))], names=["u", "v"])
            last, hub = bands[-1], nodes.take(pa.array(of[-1:]))

    return dealt(members, "band").sortWithinPartitions("band", "node").mapInArrow(pair, f"u {NODE}, v {NODE}").distinct()


def across_components(members: DataFrame, sketch: DataFrame, docs: DataFrame, size: int, percent: int, most: int = 4000) -> DataFrame:
    """Links between nodes of one band that the components found so far don't join.

    ``members`` has ``band``, ``node`` and ``component``; bands and signatures
    are taken from ``sketch`` for the nodes of bands that are still open.

    Signatures are compared in blocks; where five standard errors above the
    estimate would be similar enough, the full sets are compared.  A pair with
    several bands in common is compared in the first.  A band with more than
    ``most`` nodes is dealt out in tiles, so no task gathers it.
    """
    still_open = members.groupBy("band").agg(F.min("component").alias("a"), F.max("component").alias("b"), F.count("*").alias("n")).where("a != b")
    tiles = F.ceil(F.col("n") / most).cast("int")
    rows = members.join(still_open, "band").withColumn("tiles", tiles).withColumn("own", F.pmod(F.xxhash64("node"), "tiles").cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    place = F.struct("band", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "own")
    places = rows.groupBy("node").agg(F.collect_list(place).alias("places"), F.any_value("component").alias("component"))
    places = places.join(sketch.select("node", "signature", "bands"), "node").select("*", "node.doc", "node.copy")
    texts = places.join(docs, same_document(places, docs)).select("node", "component", "signature", "bands", "text", F.explode("places").alias("place"))
    share = percent / 100
    least = share - 5 * (share * (1 - share) / (BANDS * ROWS)) ** 0.5

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        column = {c: table[c].chunk(0) for c in ("node", "component", "signature", "bands", "text", "own", "one", "two", "band")}
        signs = np.frombuffer(b"".join(column["signature"].to_pylist()), np.uint16).reshape(table.num_rows, -1)
        bands = column["bands"].flatten().to_numpy().reshape(table.num_rows, -1)
        here = int(np.argmax(bands[0] == column["band"][0].as_py()))
        own, component = column["own"].to_numpy(), _codes(column["component"])
        split = column["one"][0].as_py() != column["two"][0].as_py()
        sets = [np.sort(h[a:b]) for _, data, offsets in blocks(column["text"], BLOCK) for h, f in [shingle_sets(data, offsets, size)] for a, b in pairwise(f)]
        left, right = [], []
        for i in range(table.num_rows - 1):
            differ = component[i + 1 :] != component[i]
            if split:
                differ &= own[i + 1 :] != own[i]
            rest = np.flatnonzero(differ) + i + 1
            rest = rest[(signs[rest] == signs[i]).mean(axis=1) >= least]
            rest = rest[np.argmax(bands[rest] == bands[i], axis=1) == here]
            if len(rest):
                sizes = np.array([len(sets[j]) for j in rest])
                every = np.concatenate([sets[j] for j in rest])
                found = sets[i][np.minimum(np.searchsorted(sets[i], every), len(sets[i]) - 1)] == every
                common = np.add.reduceat(found.astype(np.int64), np.cumsum(sizes) - sizes)
                near = rest[100 * common >= percent * (sizes + len(sets[i]) - common)]
                near = near[np.unique(component[near], return_index=True)[1]]  # one link joins a whole component
                component[np.isin(component, component[near])] = component[i]
                left += [i] * len(near)
                right += near.tolist()
        return pa.table({"u": column["node"].take(pa.array(left, pa.int64())), "v": column["node"].take(pa.array(right, pa.int64()))})

    groups = texts.select("place.*", "node", "component", "signature", "bands", "text").groupBy("band", "one", "two")
    return groups.applyInArrow(compare, f"u {NODE}, v {NODE}")


def _codes(column: pa.Array) -> np.ndarray:
    """A number for each different struct."""
    numbers: dict[tuple, int] = {}
    return np.array([numbers.setdefault(tuple(x.values()), len(numbers)) for x in column.to_pylist()])


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 85) -> DataFrame:
    """Group documents that are linked by a similarity of at least ``percent``.

    A document's set holds its different sequences of ``size`` words, split at
    ASCII white space, A-Z lower-cased; similarity is the size of two sets'
    intersection over that of their union.  Returns ``row`` (a struct of the
    input's columns), ``shingles`` (the set's size), ``component`` (the
    smallest id reachable over links) and ``kept`` (whether this is the
    document of that id).  Documents without words are linked with nothing.
    Null ids come last and rows equal in id and text are one document.
    """
    rows, unique = identified(docs, id_col, text_col)
    node = F.struct(F.col("doc").isNull().alias("missing"), "doc", "copy").alias("node")
    sketch = stage(sketches(unique, size), "sketches").withColumn("node", node)
    # Equal sets are one node of the graph: their first document.
    firsts = sketch.where("shingles > 0").groupBy("sum", "mix").agg(F.min("node").alias("first"))
    members = stage(sketch.select("node", "sum", "mix", "doc", "copy", "shingles").join(firsts, ["sum", "mix"], "left"), "members")
    single = members.where("node = first").select("node")
    bands = sketch.join(single, "node").select("node", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").count().where("count > 1").select("band")
    banded = stage(bands.join(shared, "band"), "bands")
    links = stage(confirmed(first_of_band(banded), unique, size, percent), "links")
    components = connected_components(links)
    labelled = banded.join(components.withColumnRenamed("u", "node"), "node", "left").withColumn("component", F.coalesce("v", "node"))
    rest = stage(across_components(labelled, sketch, unique, size, percent), "rest")
    if rest.limit(1).count():
        components = connected_components(links.union(rest))
    of = members.join(components.withColumnRenamed("u", "first"), "first", "left")
    result = of.select("doc", "copy", "node", "shingles", F.coalesce("v", "first", "node").alias("component"))
    return rows.join(result, same_document(rows, result)).select(
        "row", "shingles", F.col("component.doc").alias("component"), (F.col("node") == F.col("component")).alias("kept")
    )


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 85) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest id, once."""
    kept = near_duplicates(docs, id_col, text_col, size, percent).where("kept").select("row.*")
    repeated = kept.groupBy(id_col).count().where("count > 1").limit(1).count()
    return kept.dropDuplicates([id_col, text_col]) if repeated else kept
