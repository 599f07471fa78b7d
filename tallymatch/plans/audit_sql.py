"""Reference SQL (DuckDB dialect) for the audit queries of :mod:`tallymatch.plans.audit`."""

from tallymatch.plans.audit import required_columns
from tallymatch.plans.book_bank_sql import RECON_BOOK_VS_BANK_SQL
from tallymatch.plans.loans_sql import RECON_LOANS_SQL
from tallymatch.plans.payouts_sql import RECON_PAYOUTS_SQL


def _validate() -> str:
    parts = []
    for table, cols in required_columns().items():
        for c in cols:
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, EXISTS (SELECT 1 FROM "
                f"information_schema.columns WHERE table_name = '{table}' AND column_name = '{c}') AS present"
            )
    return "\nUNION ALL ".join(parts)


VALIDATE_REQUIRED_COLUMNS_SQL = _validate()

RECON_RUN_SUMMARY_SQL = f"""
WITH rows AS (
  SELECT 'book_vs_bank' AS job, side, AMOUNT, reason FROM ({RECON_BOOK_VS_BANK_SQL})
  UNION ALL SELECT 'payouts', side, AMOUNT, reason FROM ({RECON_PAYOUTS_SQL})
  UNION ALL SELECT 'loans', side, AMOUNT, reason FROM ({RECON_LOANS_SQL})
)
SELECT job, side, coalesce(reason, 'matched') AS outcome, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(SUM(AMOUNT) AS DECIMAL(38,6)) AS amount_total
FROM rows GROUP BY job, side, coalesce(reason, 'matched')"""

CSV_ROUNDTRIP_BOOK_SQL = "SELECT * FROM book_receipts"
