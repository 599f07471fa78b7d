"""The command-line runner on made-up files."""

from __future__ import annotations

import glob
import os

from tallymatch.__main__ import main

RULES = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "tallymatch", "plans", "rules")


def test_cli_reconciles_two_csv_files(spark, scratch, capsys):
    # made-up book and statement rows
    with open(f"{scratch}/book.csv", "w", encoding="utf-8", newline="") as fh:
        fh.write('paymenttype,receiptamount,transactionref,Account_No\r\nNEFT,"1,000.50",SBIN001,NA\r\n'
                 "NEFT,499.50,SBIN001,NA\r\nCASH,10.00,NA,NA\r\n")
    with open(f"{scratch}/bank.csv", "w", encoding="utf-8", newline="") as fh:
        fh.write('Description,Debit\r\nTO NEFT UTR SBIN001 ACME,"1,500.00"\r\n')
    code = main(["--rules", f"{RULES}/book_vs_bank.yml", "--left", f"{scratch}/book.csv",
                 "--right", f"{scratch}/bank.csv", "--out", f"{scratch}/out"])
    assert code == 0
    assert sorted(os.path.basename(p) for p in glob.glob(f"{scratch}/out/*")) == [
        "matchedDF", "unmatchedDF_1", "unmatchedDF_2"]
    printed = capsys.readouterr().out
    assert "matched" in printed and "Match not Found" in printed


def test_cli_reconciles_an_inbox_folder(spark, scratch, capsys):
    # made-up inbox: two book files in dated folders, one statement file, one unrelated file
    files = {
        "2026-11-01/Book-Data-SBI-1.csv": 'paymenttype,receiptamount,transactionref,Account_No\r\nNEFT,"1,000.50",SBIN001,NA\r\n',
        "2026-11-02/Book-Data-SBI-2.csv": "paymenttype,receiptamount,transactionref,Account_No\r\nNEFT,499.50,SBIN001,NA\r\n",
        "2026-11-02/Bank-Data-SBI-1.csv": 'Description,Debit\r\nTO NEFT UTR SBIN001 ACME,"1,500.00"\r\n',
        "2026-11-02/README-1.txt": "not data\n",
    }
    for rel, text in files.items():
        os.makedirs(os.path.dirname(f"{scratch}/inbox/{rel}"), exist_ok=True)
        with open(f"{scratch}/inbox/{rel}", "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    code = main(["--rules", f"{RULES}/book_vs_bank.yml", "--inbox", f"{scratch}/inbox", "--out", f"{scratch}/out"])
    assert code == 0
    printed = capsys.readouterr().out
    assert "matched" in printed and "1500.000000" in printed


def test_cli_incremental_run_processes_new_files_only(spark, scratch):
    import glob as _glob

    # made-up inbox files arriving in two steps
    os.makedirs(f"{scratch}/inbox/d1")
    with open(f"{scratch}/inbox/d1/Book-Data-SBI-1.csv", "w", encoding="utf-8", newline="") as fh:
        fh.write("paymenttype,receiptamount,transactionref,Account_No\r\nNEFT,500.00,SBIN9,NA\r\n")
    with open(f"{scratch}/inbox/d1/Bank-Data-SBI-1.csv", "w", encoding="utf-8", newline="") as fh:
        fh.write("Description,Debit\r\nTO NEFT UTR SBIN9 X,200.00\r\n")
    args = ["--rules", f"{RULES}/book_vs_bank.yml", "--inbox", f"{scratch}/inbox", "--out", f"{scratch}/out",
            "--incremental", "--progress", f"{scratch}/progress"]
    assert main(args) == 0
    first = "".join(open(p, encoding="utf-8").read() for p in _glob.glob(f"{scratch}/out/matchedDF/part-*"))
    assert "SBIN9" not in first
    os.makedirs(f"{scratch}/inbox/d2")
    with open(f"{scratch}/inbox/d2/Bank-Data-SBI-2.csv", "w", encoding="utf-8", newline="") as fh:
        fh.write("Description,Debit\r\nTO NEFT UTR SBIN9 X,300.00\r\n")
    assert main(args) == 0
    second = "".join(open(p, encoding="utf-8").read() for p in _glob.glob(f"{scratch}/out/matchedDF/part-*"))
    assert "SBIN9,500.000000" in second


def test_cli_reads_parquet_tables(spark, sf_small, scratch, capsys):
    code = main(["--rules", f"{RULES}/loans.yml", "--left", f"{sf_small}/loan_payables.parquet",
                 "--right", f"{sf_small}/portfolio_report.parquet", "--format", "parquet", "--out", f"{scratch}/out"])
    assert code == 0
    printed = capsys.readouterr().out
    assert "matched" in printed and "Unique UID couldn't be established" in printed


def test_line_breaks_short_rows_and_sides_of_unequal_width(spark, scratch):
    """The two files and their rules are made up."""
    import csv
    import glob
    import os

    import yaml

    from tallymatch.__main__ import main

    files = {"a.csv": 'ref,note,amount\r\nR1,"two\r\nlines",10\r\nR2,short\r\n', "b.csv": "ref,amount\r\nR1,10\r\nR3,4\r\n"}
    rules = {"matchingRules": {"matchCondition": "df1.ref = df2.ref AND df1.amount = df2.amount", "fileMatchType": {"a": "ALL", "b": "ALL"}}}
    for name, text in {**files, "rules.yml": yaml.safe_dump({"rules": rules})}.items():
        with open(f"{scratch}/{name}", "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    args = ["--rules", f"{scratch}/rules.yml", "--left", f"{scratch}/a.csv", "--right", f"{scratch}/b.csv", "--out", f"{scratch}/out", "--single-file"]
    assert main(args) == 0
    rows = {}
    for folder in os.listdir(f"{scratch}/out"):
        (name,) = glob.glob(f"{scratch}/out/{folder}/part-*")
        with open(name, encoding="utf-8", newline="") as fh:
            rows[folder] = list(csv.reader(fh))[1:]
    assert rows == {"matchedDF": [["R1", "two\r\nlines", "10"]], "unmatchedDF_1": [["R2", "short", "", "Match not Found"]], "unmatchedDF_2": [["R3", "4", "Match not Found"]]}
