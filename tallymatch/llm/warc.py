"""Convert legacy ARC web archives to WARC, and read both.

Archives are written and read as Spark text files whose lines end in a line
feed, so they can lie in any store that Spark reaches.  A reader follows the
declared lengths, never the content: a payload may hold anything.  Compressed
archives aren't split, so one task sees a file's lines in order.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ARC_RECORDS = (
    "target_uri string, ip string, warc_date string, content_type string, record_id string, record_type string, "
    "payload_digest string, payload_bytes long, truncated boolean, block binary"
)
WARC_RECORDS = "record_type string, headers map<string,string>, truncated boolean, block binary"


def _lines(spark: SparkSession, path: str, suffix: str) -> DataFrame:
    """The lines of archives ending in ``.gz`` or ``suffix`` as bytes, each with its file.

    One task sees a file from front to end.  Spark splits uncompressed files,
    so their lines are brought together again in order.
    """
    reader = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n")
    columns = F.xxhash64(F.col("_metadata.file_path")).alias("file"), F.col("value").cast("binary").alias("line")
    packed = reader.option("pathGlobFilter", "*.gz").text(path).select(*columns)
    place = F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row")
    plain = reader.option("pathGlobFilter", f"*{suffix}").text(path).select(*columns, *place)
    return packed.union(plain.repartition("file").sortWithinPartitions("file", "block", "row").select("file", "line"))


class _Stream:
    """Bytes of one file that arrive piece by piece."""

    def __init__(self) -> None:
        self.pieces: list[bytes] = []
        self.size = 0

    def add(self, piece: bytes) -> None:
        self.pieces.append(piece)
        self.size += len(piece)

    def whole(self) -> bytes:
        if len(self.pieces) > 1:
            self.pieces = [b"".join(self.pieces)]
        return self.pieces[0] if self.pieces else b""

    def drop(self, count: int) -> None:
        rest = self.whole()[count:]
        self.pieces, self.size = [rest], len(rest)


def _records(batches: Iterator[pa.RecordBatch], header: Callable[[bytes, int], tuple[dict, int, int] | None]) -> Iterator[list[dict]]:
    """Cut files into records by their headers.

    ``header(data, at)`` gives a record's fields, the place of its block and
    the block's length, or None while the header isn't complete.
    """
    file, stream, needed = None, _Stream(), 0

    def cut(end: bool) -> list[dict]:
        nonlocal needed
        out, at = [], 0
        data = stream.whole()
        while True:
            while data[at : at + 1] in (b"\n", b"\r"):
                at += 1
            found = header(data, at) if at < len(data) else None
            if found is None:
                needed = 0
                break
            fields, block, length = found
            if block + length > len(data) and not end:
                needed = block + length - at
                break
            out.append(fields | {"truncated": block + length > len(data), "block": data[block : block + length]})
            at = block + length
        stream.drop(at)
        return out

    for batch in batches:
        files = batch["file"].to_pylist()
        lines = batch["line"].to_pylist()
        low = 0
        while low < len(lines):
            if files[low] != file:
                if file is not None:
                    yield cut(True)
                file, stream, needed = files[low], _Stream(), 0
            high = low + 1
            while high < len(lines) and files[high] == file:
                high += 1
            stream.add(b"\n".join([*lines[low:high], b""]))
            low = high
            if stream.size >= needed:
                yield cut(False)
    if file is not None:
        yield cut(True)


def payload_of(block: bytes) -> bytes:
    """The body of an HTTP message; any other block is its own payload."""
    if not block.startswith(b"HTTP/"):
        return block
    return block.partition(b"\r\n\r\n")[2]


def sha1_digest(data: bytes) -> str:
    """``sha1:`` and the digest in Base32, as WARC headers carry it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def read_arc(spark: SparkSession, path: str, blocks: bool = True) -> DataFrame:
    """Records of the ARC files (versions 1 and 2) under ``path``, with the fields that WARC needs.

    A file's first record declares the names of the header fields; the last
    one is always the block's length, and the first, the URI, may hold spaces.  Identifiers are made from URI, date and
    digest, so a repeated conversion gives the same ones.  ``blocks`` false
    leaves the content out.  A block that ends before its declared length is
    marked ``truncated``.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: list[str] = []

        def header(data: bytes, at: int) -> tuple[dict, int, int] | None:
            nonlocal names
            end = data.find(b"\n", at)
            if end < 0:
                return None
            line = data[at:end].decode("utf-8", "replace").split(" ")
            if line[0].startswith("filedesc://"):
                second = data.find(b"\n", end + 1)
                third = data.find(b"\n", second + 1)
                if second < 0 or third < 0:
                    return None
                names = data[second + 1 : third].decode().split(" ")
            elif names:
                line = " ".join(line).rsplit(" ", len(names) - 1)
            if not line[-1].isdigit() or len(line) < len(names):
                raise ValueError(f"not an ARC record: {' '.join(line)[:200]}")
            return {"line": line}, end + 1, int(line[-1])

        for found in _records(batches, header):
            rows = [_converted(dict(zip(names, r["line"], strict=False)), r, blocks) for r in found if not r["line"][0].startswith("filedesc://")]
            for low in range(0, len(rows), 500):
                yield pa.RecordBatch.from_pylist(rows[low : low + 500], _ARC_SCHEMA)

    return _lines(spark, path, ".arc").mapInArrow(parse, ARC_RECORDS)


_ARC_SCHEMA = pa.schema(
    [(c, pa.string()) for c in ("target_uri", "ip", "warc_date", "content_type", "record_id", "record_type", "payload_digest")]
    + [("payload_bytes", pa.int64()), ("truncated", pa.bool_()), ("block", pa.binary())]
)


def _converted(fields: dict[str, str], record: dict, blocks: bool) -> dict:
    """WARC fields of an ARC record."""
    block = record["block"]
    payload = payload_of(block)
    digest = sha1_digest(payload)
    day = fields["Archive-date"].ljust(14, "0")
    date = f"{day[:4]}-{day[4:6]}-{day[6:8]}T{day[8:10]}:{day[10:12]}:{day[12:14]}Z"
    return {
        "target_uri": fields["URL"],
        "ip": fields["IP-address"],
        "warc_date": date,
        "content_type": "application/http; msgtype=response" if block.startswith(b"HTTP/") else fields["Content-type"],
        "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join((fields['URL'], date, digest)))}>",
        "record_type": "response" if block.startswith(b"HTTP/") else "resource",
        "payload_digest": digest,
        "payload_bytes": len(payload),
        "truncated": record["truncated"],
        "block": block if blocks else None,
    }


def convert_arc(spark: SparkSession, arc_path: str, warc_path: str, first: Column, least_bytes: int = 0) -> None:
    """Write the ARC files under ``arc_path`` as WARC files under ``warc_path``.

    Of records with equal payloads of at least ``least_bytes``, the one with
    the smallest ``first`` (a column over the fields of :func:`read_arc`;
    null comes last) keeps its payload; the others become ``revisit`` records
    that refer to it.  Records that share the smallest value all keep theirs.
    """
    same = (
        read_arc(spark, arc_path, blocks=False)
        .where(F.col("payload_bytes") >= least_bytes)
        .groupBy("payload_digest")
        .agg(F.min(F.struct(first.isNull().alias("missing"), first.alias("first"), "target_uri", "warc_date", "record_id")).alias("origin"), F.count("*").alias("n"))
        .where("n > 1")
    )
    records = read_arc(spark, arc_path).withColumn("own", first)
    joined = records.join(same, "payload_digest", "left")
    again = F.col("origin").isNotNull() & ~F.col("own").eqNullSafe(F.col("origin.first"))
    fields = ["target_uri", "ip", "warc_date", "content_type", "record_id", "record_type", "payload_digest", "payload_bytes", "block"]
    written = joined.select(*fields, F.when(again, F.col("origin")).alias("origin")).mapInArrow(_written, "record binary")
    lines = written.select(F.col("record").cast("string").alias("value"))
    lines.write.option("lineSep", "\n").option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").text(warc_path)


def _written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """WARC records without their last line feed, which the text writer adds."""
    for batch in batches:
        for low in range(0, batch.num_rows, 500):
            rows = [_record(r).removesuffix(b"\n") for r in batch.slice(low, 500).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], names=["record"])


def _record(row: dict) -> bytes:
    block, origin = row["block"], row["origin"]
    headers = {
        "WARC-Type": "revisit" if origin else row["record_type"],
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": row["warc_date"],
        "WARC-Target-URI": row["target_uri"],
        "WARC-IP-Address": row["ip"],
        "WARC-Payload-Digest": row["payload_digest"],
        "X-Payload-Length": row["payload_bytes"],
        "Content-Type": row["content_type"],
    }
    if origin:
        block = block[: len(block) - row["payload_bytes"]]
        headers |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": origin["record_id"],
            "WARC-Refers-To-Target-URI": origin["target_uri"],
            "WARC-Refers-To-Date": origin["warc_date"],
        }
    headers |= {"WARC-Block-Digest": sha1_digest(block), "Content-Length": len(block)}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of the WARC files under ``path``, compressed or not: type, headers and block."""

    def header(data: bytes, at: int) -> tuple[dict, int, int] | None:
        end = data.find(b"\r\n\r\n", at)
        if end < 0:
            return None
        version, *lines = data[at:end].decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"not a WARC record: {version[:200]}")
        headers = {name: value for name, _, value in (line.partition(": ") for line in lines)}
        return {"headers": headers, "record_type": headers["WARC-Type"]}, end + 4, int(headers["Content-Length"])

    kinds = [("record_type", pa.string()), ("headers", pa.map_(pa.string(), pa.string())), ("truncated", pa.bool_()), ("block", pa.binary())]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _records(batches, header):
            for low in range(0, len(found), 500):
                rows = [r | {"headers": list(r["headers"].items())} for r in found[low : low + 500]]
                yield pa.RecordBatch.from_pylist(rows, pa.schema(kinds))

    return _lines(spark, path, ".warc").mapInArrow(parse, WARC_RECORDS)
