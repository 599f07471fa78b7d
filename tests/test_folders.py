"""Folders of files, each reconciled on its own.  All files are made up for the tests."""

from __future__ import annotations

import csv
import glob
from collections import Counter

import pytest

from tallymatch.plans import folders
from tallymatch.plans.rules import load_rules

from .helpers import D, rows_of
from .test_sources_sinks import listing
from .xlsx_builder import build_workbook

BOOK = "paymenttype,receiptamount,transactionref,Account_No\r\n"
BANK = "Description,Debit\r\n"
LOANS = b"LENDER_LOAN_ID,LOAN_AMOUNT\r\nL1,100\r\nL2,50\r\nL2,60\r\n"


def sheet(name, *rows):
    return build_workbook([("Summary", [(1, {"A": "x"})]), (name, [(i, dict(zip("ABCD", r))) for i, r in enumerate(rows, start=1)])])


PORTFOLIO = sheet("Portfolio", ("Loan_Reference", "Loan_Amount"), ("L1", 100), ("TOTAL", 100))
FILES = {
    "/d/1/Book-Data-SBI-a.csv": f"{BOOK}NEFT,100,SBIN1,NA\r\nNEFT,5,SBIN2,NA\r\n".encode(),
    "/d/1/Bank-Data-SBI-a.csv": f"{BANK}NEFT SBIN1,60\r\n".encode(),
    "/d/1/Bank-Data-SBI-b.csv": f"{BANK}NEFT SBIN1,40\r\n".encode(),
    "/d/1/Recon-File-a.csv": LOANS,
    "/d/1/Portfolio Report a.xlsx": PORTFOLIO,
    # The same references again: neither summed nor matched across folders.
    "/d/2/Book-Data-SBI-a.xlsx": build_workbook([("Receipts", [
        (1, {"A": "paymenttype", "B": "receiptamount", "C": "transactionref", "D": "Account_No"}), (2, {"A": "NEFT", "B": 100, "C": "SBIN1", "D": "NA"}),
    ])]),
    "/d/2/Bank-Data-SBI-a.csv": f"{BANK}NEFT SBIN2,5\r\n".encode(),
    "/d/2/Recon-File-a.csv": b"LENDER_LOAN_ID,LOAN_AMOUNT\r\nL2,50\r\n",
    "/d/2/Portfolio Report a.csv": b"Loan_Reference,Loan_Amount\r\nL2,50\r\n",
}
FAULTY = {
    "/d/3/Book-Data-SBI-a.csv": b"paymenttype,transactionref\r\nNEFT,SBIN1\r\n",
    "/d/3/Bank-Data-SBI-a.csv": b"description,Debit\r\n",
    "/d/3/Recon-File-a.csv": LOANS,
    "/d/3/Portfolio Report a.xlsx": sheet("portfolio", ("Loan_Reference", "Loan_Amount")),
    "/d/4/README.txt": b"nothing here",
    "/d/4/Bank-Data-SBI-a.txt": b"nor here",
    "/d/5/Portfolio Report a.xlsx": b"no workbook",
    "/d/5/Recon-File-a.csv": b"",
    "/d/5/Book-Data-SBI-a.csv": f"{BOOK}".encode(),
}


def test_faults_are_listed(spark):
    got = {(r.folder, r.job): (r.problem, r.missing) for r in folders.check_folders(listing(spark, FILES | FAULTY), folders.daily_jobs()).collect()}
    assert got == {
        ("/d/1", "book_vs_bank"): (None, []), ("/d/1", "loans"): (None, []), ("/d/2", "book_vs_bank"): (None, []), ("/d/2", "loans"): (None, []),
        ("/d/3", "book_vs_bank"): ("Column not found", ["Account_No", "Description", "receiptamount"]),
        ("/d/3", "loans"): ("Sheet not found", ["Portfolio"]),
        ("/d/4", "book_vs_bank"): ("File not found", ["Bank-Data-SBI", "Book-Data-SBI"]),
        ("/d/4", "loans"): ("File not found", ["Portfolio Report", "Recon-File"]),
        ("/d/5", "book_vs_bank"): ("File not found", ["Bank-Data-SBI"]),
        ("/d/5", "loans"): ("Sheet not found", ["Portfolio"]),
    }


def test_no_row_crosses_folders(spark, scratch):
    checks, results = folders.reconcile_folders(listing(spark, FILES | FAULTY), folders.daily_jobs())
    names = ["folder", "key", "amount"]
    conflict = "Unique UID couldn't be established"
    assert rows_of(results["book_vs_bank"].stacked(names)) == Counter([
        (1, "/d/1", "SBIN1", D(100), None), (1, "/d/1", "SBIN2", D(5), "Match not Found"), (1, "/d/2", "SBIN1", D(100), "Match not Found"),
    ])
    assert rows_of(results["loans"].stacked(names)) == Counter([
        (1, "/d/1", "L1", D(100), None), (1, "/d/1", "L2", D(50), conflict), (1, "/d/1", "L2", D(60), conflict), (1, "/d/2", "L2", D(50), None),
    ])

    folders.write_folders(checks, results, scratch)
    written = {}
    for name in glob.glob(f"{scratch}/runs/*/*/*/part-*"):
        job, folder, result = (part.split("=")[1] for part in name.split("/")[-4:-1])
        with open(name, encoding="utf-8", newline="") as fh:
            assert written.setdefault((job, folder[-1], result), rows := list(csv.reader(fh))) is rows  # one file each
    assert len(written) == 2 * 2 * 3
    assert written["book_vs_bank", "1", "unmatchedDF_1"] == [["TRANSACTION_REF", "AMOUNT", "reason"], ["SBIN2", "5.000000", "Match not Found"]]
    assert written["book_vs_bank", "2", "matchedDF"] == [["TRANSACTION_REF", "AMOUNT"]]
    (failed,) = glob.glob(f"{scratch}/failed/part-*")
    with open(failed, encoding="utf-8") as fh:
        assert len(list(csv.reader(fh))) == 1 + 6


def test_a_side_takes_only_the_file_types_its_rules_name(spark):
    """A workbook named like a CSV side's files changes nothing."""
    from tallymatch.plans.landing import reconcile_inbox

    rules = load_rules("book_vs_bank")
    clean = {k: v for k, v in FILES.items() if k.startswith("/d/1/")}
    with_book = clean | {"/d/1/Book-Data-SBI-z.xlsx": FILES["/d/2/Book-Data-SBI-a.xlsx"]}
    names = ["key", "amount"]
    assert rows_of(reconcile_inbox(listing(spark, with_book), rules).stacked(names)) == rows_of(reconcile_inbox(listing(spark, clean), rules).stacked(names))
