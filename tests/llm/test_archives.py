"""Web archives: both ARC versions, odd headers and cut files.  All records are made up."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import functions as F

from tallymatch.llm import suffix_dedup, warc
from tallymatch.llm.phrase_dedup import remove_phrases

FIRST = "URL IP-address Archive-date Content-type Archive-length"
SECOND = "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"


def arc(version: int, *records: tuple[str, str, bytes]) -> bytes:
    names, more = (SECOND, "200 - - 0 a.arc ") if version == 2 else (FIRST, "")
    about = f"{version} 0 tests\n{names}\n".encode()
    out = f"filedesc://a.arc 0.0.0.0 20260101000000 text/plain {more}{len(about)}\n".encode() + about
    for uri, date, block in records:
        out += f"\n{uri} 192.0.2.7 {date} text/html {more}{len(block)}\n".encode() + block
    return out


PAGE = b"HTTP/1.1 200 OK\r\nContent-Length: 4\r\n\r\nbody"


def save(folder: str, name: str, data: bytes) -> None:
    with (gzip.open if name.endswith(".gz") else open)(os.path.join(folder, name), "wb") as fh:
        fh.write(data)


@pytest.mark.parametrize("name", ["a.arc", "a.arc.gz"])
@pytest.mark.parametrize("version", [1, 2])
def test_uris_with_spaces_in_plain_and_packed_files(spark, scratch, name, version):
    big = b"line\n" * 40_000
    save(scratch, name, arc(version, ("http://x/a b c", "20260203040506", PAGE), ("http://x/big", "2026", big), ("http://x/z", "20260203040506", PAGE)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")  # several splits for the plain file
    try:
        got = {r.target_uri: (r.ip, r.warc_date, r.record_type, bytes(r.block), r.truncated) for r in warc.read_arc(spark, scratch).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {
        "http://x/a b c": ("192.0.2.7", "2026-02-03T04:05:06Z", "response", PAGE, False),
        "http://x/big": ("192.0.2.7", "2026-00-00T00:00:00Z", "resource", big, False),
        "http://x/z": ("192.0.2.7", "2026-02-03T04:05:06Z", "response", PAGE, False),
    }


def test_equal_pages_refer_to_the_first(spark, scratch):
    os.makedirs(f"{scratch}/in")
    save(f"{scratch}/in", "a.arc", arc(1, ("http://x/2", "2026", PAGE), ("http://x/1", "2026", PAGE), ("http://x/3", "2026", b"HTTP/1.1 200 OK\r\n\r\n")))
    warc.convert_arc(spark, f"{scratch}/in", f"{scratch}/out", F.col("target_uri"))
    got = {r.headers["WARC-Target-URI"]: (r.record_type, r.headers.get("WARC-Refers-To-Target-URI"), r.headers["X-Payload-Length"]) for r in warc.read_warc(spark, f"{scratch}/out").collect()}
    assert got == {"http://x/1": ("response", None, "4"), "http://x/2": ("revisit", "http://x/1", "4"), "http://x/3": ("response", None, "0")}


def test_a_cut_record_is_marked_and_a_broken_header_fails(spark, scratch):
    save(scratch, "a.arc", arc(1, ("http://x/1", "2026", PAGE))[:-2])
    (row,) = warc.read_arc(spark, scratch).collect()
    assert row.truncated and bytes(row.block).startswith(PAGE[:-2])
    save(scratch, "b.arc", arc(1) + b"\nhttp://x/1 without a length\n")
    with pytest.raises(Exception, match="not an ARC record"):
        warc.read_arc(spark, scratch).collect()


def test_no_archives(spark, scratch):
    assert warc.read_arc(spark, scratch).count() == 0


def test_long_windows_tell_texts_apart_that_differ_in_one_place(spark):
    """A byte or word changed anywhere between two long texts must stay, whatever the window."""
    raw = "".join(chr(33 + i * 7919 % 90) for i in range(220))
    words = [f"w{i}" for i in range(110)]
    docs = [(0, raw)] + [(i, raw[: 5 * i] + "\x7e" + raw[5 * i + 1 :]) for i in range(1, 44)]
    cut = suffix_dedup.remove_repeats(spark.createDataFrame(docs, "doc_id long, text string"), window=126)
    got = {r[0]: bytes(r[1]) for r in cut.select("row.doc_id", "kept").collect()}
    seen: set[bytes] = set()
    for i, text in docs:
        data, gone = text.encode(), bytearray(len(text))
        for at in range(len(data) - 125):
            if data[at : at + 126] in seen:
                gone[at : at + 126] = b"\1" * 126
            seen.add(data[at : at + 126])
        assert got[i] == bytes(c for c, g in zip(data, gone, strict=True) if not g)

    phrases = [(0, words)] + [(i, [*words[: 2 * i], "new", *words[2 * i + 1 :]]) for i in range(20, 36)]
    cut = remove_phrases(spark.createDataFrame([(i, " ".join(w)) for i, w in phrases], "doc_id long, text string"), window=63)
    got = {r[0]: r[1] for r in cut.select("row.doc_id", "kept").collect()}
    places: dict[tuple, int] = {}
    for _, w in phrases:
        for k in range(len(w) - 62):
            places[tuple(w[k : k + 63])] = places.get(tuple(w[k : k + 63]), 0) + 1
    for i, w in phrases:
        gone = {k + j for k in range(len(w) - 62) if places[tuple(w[k : k + 63])] > 1 for j in range(63)}
        assert got[i] == " ".join(x for k, x in enumerate(w) if k not in gone)


def test_a_stage_keeps_columns_named_like_its_own(spark):
    import corpus_pipeline

    docs = spark.createDataFrame([(1, "a" * 300, 300, "mine")], "doc_id long, text string, n_chars long, kept string")
    out = corpus_pipeline.cut_repeats(spark, docs, "")
    assert out.columns == docs.columns
    assert [tuple(r) for r in out.collect()] == [(1, "a", 1, "mine")]  # all later strings of 100 started earlier
