"""Inbox jobs against an independent reading: DuckDB's CSV reader over the same files, then the reference SQL."""

from __future__ import annotations

import os

import duckdb
import pyarrow.parquet as pq
import pytest

from tallymatch.plans import landing
from tallymatch.plans.book_bank_sql import RECON_BOOK_VS_BANK_SQL
from tallymatch.plans.payouts_sql import RECON_PAYOUTS_SQL

from .conftest import bag, data_dirs


def _extract(tables_dir: str, target: str) -> dict[str, list[str]]:
    """Write every inbox file under ``target``; return local paths per file-name prefix."""
    table = pq.read_table(os.path.join(tables_dir, "landing_files.parquet"), columns=["path", "content"])
    out: dict[str, list[str]] = {}
    for path, content in zip(table.column("path").to_pylist(), table.column("content").to_pylist()):
        name = path.rsplit("/", 1)[-1]
        local = os.path.join(target, f"{len(os.listdir(target))}-{name}")
        with open(local, "wb") as fh:
            fh.write(content)
        for prefix in ("Book-Data-SBI", "Bank-Data-SBI", "Bank-Payouts", "Recon-File"):
            if name.startswith(prefix) and name.endswith(".csv"):
                out.setdefault(prefix, []).append(local)
    return out


def _views(files: dict[str, list[str]], names: dict[str, str]):
    con = duckdb.connect()
    for prefix, view in names.items():
        paths = ", ".join(f"'{p}'" for p in files[prefix])
        con.execute(
            f"CREATE VIEW {view} AS SELECT * FROM read_csv([{paths}], header = true, all_varchar = true, "
            f"union_by_name = true, quote = '\"', escape = '\"', null_padding = true)"
        )
    return con


@pytest.mark.parametrize("tables_dir", data_dirs(), ids=lambda d: d.rstrip("/").split("/")[-1])
def test_book_vs_bank_from_inbox(spark, tables_dir, scratch):
    files = _extract(tables_dir, scratch)
    con = _views(files, {"Book-Data-SBI": "book_receipts", "Bank-Data-SBI": "bank_statement"})
    expected = bag(con.execute(RECON_BOOK_VS_BANK_SQL).fetchall())
    got = landing.recon_book_vs_bank_from_landing(spark, tables_dir, out_dir=f"{scratch}/out")
    assert bag(tuple(r) for r in got.collect()) == expected


@pytest.mark.parametrize("tables_dir", data_dirs(), ids=lambda d: d.rstrip("/").split("/")[-1])
def test_payouts_from_inbox(spark, tables_dir, scratch):
    files = _extract(tables_dir, scratch)
    con = _views(files, {"Bank-Payouts": "bank_payouts", "Recon-File": "loan_payables"})
    expected = bag(con.execute(RECON_PAYOUTS_SQL).fetchall())
    got = landing.recon_payouts_from_landing(spark, tables_dir, out_dir=f"{scratch}/out")
    assert bag(tuple(r) for r in got.collect()) == expected


@pytest.mark.parametrize("tables_dir", data_dirs(), ids=lambda d: d.rstrip("/").split("/")[-1])
def test_statement_files_parse_like_duckdb(spark, tables_dir, scratch):
    files = _extract(tables_dir, scratch)
    con = _views(files, {"Bank-Data-SBI": "lines"})
    cols = ["Txn_Date", "Value_Date", "Description", "Ref_No_Cheque_No", "Branch_Code", "Debit", "Credit", "Balance"]
    expected = bag(con.execute(f"SELECT {', '.join(cols)} FROM lines").fetchall())
    got = landing.parse_landing_csv(spark, tables_dir)
    assert got.columns == ["path"] + cols
    assert bag(tuple(r) for r in got.select(*cols).collect()) == expected
