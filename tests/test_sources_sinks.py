"""Readers and writers on made-up files: inbox CSV and workbook parsing, prefix selection, CSV and text sinks."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import io
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType, TimestampType
from tallymatch.result import Result
from tallymatch.sinks.csv_sink import read_csv_folder, sink_csv, sink_results
from tallymatch.sinks.fixed_width import fixed_width_lines, sink_fixed_width

from .helpers import text_frame
from .xlsx_builder import build_workbook

LISTING = StructType([
    StructField("path", StringType(), False),
    StructField("modificationTime", TimestampType(), False),
    StructField("length", LongType(), False),
    StructField("content", BinaryType(), True),
])


def listing(spark, files: dict[str, bytes]):
    t = dt.datetime(2026, 11, 1)
    rows = [(p, t + dt.timedelta(hours=i), len(c), bytearray(c)) for i, (p, c) in enumerate(files.items())]
    return spark.createDataFrame(rows, LISTING)


# Made-up statement files: quoted commas and quotes, a line break inside a
# quoted field, an empty field, a byte-order mark, non-Latin and decomposed text.
STATEMENT_A = (
    "﻿Txn_Date,Description,Debit\r\n"
    '01 Nov 2026,"TO NEFT UTR SBIN1 ACME, LTD",1000\r\n'
    '02 Nov 2026,"say ""hi""\r\nnext line"," 1,234.50 "\r\n'
    "03 Nov 2026,ATM FEE,\r\n"
    "04 Nov 2026,अनिल Café,5\r\n"
).encode("utf-8")
STATEMENT_B = "Debit,,Txn_Date,Description\r\n7,x,05 Nov 2026,TRANSFER TO 30001 B\r\n".encode("utf-8")


def brute_force(content: bytes, columns):
    text = content.decode("utf-8-sig")
    recs = list(csv.reader(io.StringIO(text, newline="")))
    head, body = recs[0], recs[1:]
    out = []
    for rec in body:
        row = {h: (v if v != "" else None) for h, v in zip(head, rec) if h}
        out.append(tuple(row.get(c) for c in columns))
    return out


def _portfolio_book(first_sheet_summary=True):
    portfolio = ("Portfolio", [
        (1, {"A": "Loan_Reference", "B": "Loan_Amount", "C": "Disbursal_Date", "D": "Branch"}),
        (2, {"A": "L1", "B": 10000, "C": ("date", 46327), "D": ("inline", "Anna Nagar")}),
        (3, {"A": ("inline", "L2"), "B": 12345.5, "D": "Salt Lake"}),
        (4, {"A": "L3", "B": "1,000.00"}),
        (5, {"A": "TOTAL", "B": ("formula", "SUM(B2:B4)", 23345.5), "E": "ignored"}),
    ])
    summary = ("Summary", [(1, {"A": "Report", "B": "Rows"}), (2, {"A": "Portfolio", "B": 3})])
    return build_workbook([summary, portfolio] if first_sheet_summary else [portfolio, summary])


def test_csv_sink_round_trip_keeps_spaces_quotes_and_empty_text(spark, scratch):
    # made-up values that CSV defaults would alter
    rows = [(" lead", 'say "hi"', ""), ("a,b", None, "line\nbreak"), ("नि", "x", "y")]
    df = text_frame(spark, ["a", "b", "c"], rows)
    sink_csv(df, f"{scratch}/out")
    back = read_csv_folder(spark, f"{scratch}/out", df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_empty_results_replace_old_output_with_header_only_files(spark, scratch):
    full = text_frame(spark, ["K"], [("x",)])
    empty = text_frame(spark, ["K"], [])
    with_reason = text_frame(spark, ["K", "reason"], [])
    sink_results(Result(full, full.withColumn("reason", F.lit("r")), with_reason), f"{scratch}/o")
    sink_results(Result(empty, with_reason, with_reason), f"{scratch}/o")
    for name, header in (("matchedDF", "K"), ("unmatchedDF_1", "K,reason"), ("unmatchedDF_2", "K,reason")):
        parts = [p for p in glob.glob(f"{scratch}/o/{name}/part-*")]
        text = "".join(open(p, encoding="utf-8").read() for p in parts)
        assert text.strip() == header


def test_fixed_width_report_pads_never_cuts_and_blanks_nulls(spark, scratch):
    df = text_frame(spark, ["ID", "NOTE"], [("A1", None), ("B" * 12, "ok")]).repartition(2)
    lines = sorted(r.line for r in fixed_width_lines(df, [5, 4]).collect())
    assert "ID   NOTE" in lines and "-" * 9 in lines
    assert "A1       " in lines
    assert "BBBBBBBBBBBBok  " in lines
    sink_fixed_width(df, f"{scratch}/rep", [5, 4])
    for part in glob.glob(f"{scratch}/rep/part-*"):
        if os.path.getsize(part):
            head = open(part, encoding="utf-8").read().split("\n")
            assert head[0] == "ID   NOTE" and head[1] == "-" * 9
