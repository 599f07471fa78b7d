"""Reference SQL (DuckDB dialect) for the payouts queries of :mod:`tallymatch.plans.payouts`."""

from tallymatch.plans.book_bank_sql import NA_TO_EMPTY

CONFLICT = "'Unique UID couldn''t be established'"


def _blank(*cols: str) -> str:
    return ", ".join(NA_TO_EMPTY.format(c=c) for c in cols)


def payables_cte(*extra: str) -> str:
    """CTEs ``payables_req`` and ``payables``; ``extra`` columns are NA-blanked and carried along."""
    cols = ("MERCHANT_BENE", "CUSTOMER_BENE", "MERCHANT_PAYABLE", "CUSTOMER_PAYABLE") + extra
    return f"""
payables_req AS (
  SELECT {_blank(*cols)} FROM loan_payables
), payables AS (
  SELECT *,
         TRY_CAST(TRY_CAST(trim(MERCHANT_PAYABLE) AS DECIMAL(28,6))
                  + TRY_CAST(trim(CUSTOMER_PAYABLE) AS DECIMAL(28,6)) AS DECIMAL(28,6)) AS AMOUNT,
         concat_ws('', MERCHANT_BENE, CUSTOMER_BENE) AS BENEFICIARY_NAME
  FROM payables_req
)"""


PAYABLES_CTE = payables_cte()

PAYOUTS_CTE = """
payouts AS (SELECT BENEFICIARY_NAME, AMOUNT FROM bank_payouts),
conflicted AS (
  SELECT BENEFICIARY_NAME FROM payouts GROUP BY BENEFICIARY_NAME HAVING COUNT(DISTINCT AMOUNT) > 1
),
quarantined AS (
  SELECT p.* FROM payouts p
  WHERE EXISTS (SELECT 1 FROM conflicted c WHERE c.BENEFICIARY_NAME IS NOT DISTINCT FROM p.BENEFICIARY_NAME)
),
consistent AS (
  SELECT DISTINCT p.* FROM payouts p
  WHERE NOT EXISTS (SELECT 1 FROM conflicted c WHERE c.BENEFICIARY_NAME IS NOT DISTINCT FROM p.BENEFICIARY_NAME)
)"""

SUMS_CTE = f"""{PAYABLES_CTE},
payable_totals AS (
  SELECT BENEFICIARY_NAME, CAST(SUM(AMOUNT) AS DECIMAL(28,6)) AS AMOUNT FROM payables GROUP BY BENEFICIARY_NAME
)"""

MATCH = "t.BENEFICIARY_NAME = p.BENEFICIARY_NAME AND TRY_CAST(trim(p.AMOUNT) AS DECIMAL(28,6)) = t.AMOUNT"

DERIVE_PAYABLES_SQL = f"WITH {PAYABLES_CTE} SELECT * FROM payables"

MERGE_SUM_PAYABLES_SQL = f"WITH {SUMS_CTE} SELECT * FROM payable_totals"

CHECK_UNIQUE_PAYOUTS_SQL = """
SELECT CAST(COUNT(DISTINCT ROW(BENEFICIARY_NAME)) AS BIGINT) AS uid_count,
       CAST(COUNT(DISTINCT ROW(BENEFICIARY_NAME, AMOUNT)) AS BIGINT) AS pair_count,
       COUNT(DISTINCT ROW(BENEFICIARY_NAME)) = COUNT(DISTINCT ROW(BENEFICIARY_NAME, AMOUNT)) AS is_unique
FROM bank_payouts"""

QUARANTINE_PAYOUT_CONFLICTS_SQL = f"WITH {PAYOUTS_CTE} SELECT *, {CONFLICT} AS reason FROM quarantined"

KEEP_CONSISTENT_PAYOUTS_SQL = f"WITH {PAYOUTS_CTE} SELECT * FROM consistent"

RECON_PAYOUTS_SQL = f"""WITH {PAYOUTS_CTE}, {SUMS_CTE}
SELECT 1 AS side, BENEFICIARY_NAME, AMOUNT AS AMOUNT_TEXT, TRY_CAST(trim(AMOUNT) AS DECIMAL(28,6)) AS AMOUNT,
       CASE WHEN EXISTS (SELECT 1 FROM payable_totals t WHERE {MATCH}) THEN NULL ELSE 'Match not Found' END AS reason
FROM consistent p
UNION ALL
SELECT 1, BENEFICIARY_NAME, AMOUNT, TRY_CAST(trim(AMOUNT) AS DECIMAL(28,6)), {CONFLICT} FROM quarantined
UNION ALL
SELECT 2, BENEFICIARY_NAME, NULL, AMOUNT, 'Match not Found' FROM payable_totals t
WHERE NOT EXISTS (SELECT 1 FROM consistent p WHERE {MATCH})"""

UNION_EXCEPTIONS_PAYOUTS_SQL = f"""SELECT BENEFICIARY_NAME, AMOUNT_TEXT AS AMOUNT, reason
FROM ({RECON_PAYOUTS_SQL}) WHERE side = 1 AND reason IS NOT NULL"""

MERGE_ROWS_PAYABLES_MULTI_SQL = f"""WITH {payables_cte("BENE_ACCOUNT_NO")},
rows AS (SELECT BENEFICIARY_NAME, BENE_ACCOUNT_NO, AMOUNT FROM payables),
conflicted AS (
  SELECT BENEFICIARY_NAME FROM rows GROUP BY BENEFICIARY_NAME HAVING COUNT(DISTINCT BENE_ACCOUNT_NO) > 1
)
SELECT BENEFICIARY_NAME, BENE_ACCOUNT_NO, CAST(SUM(AMOUNT) AS DECIMAL(28,6)) AS AMOUNT, CAST(NULL AS VARCHAR) AS reason
FROM rows r
WHERE NOT EXISTS (SELECT 1 FROM conflicted c WHERE c.BENEFICIARY_NAME IS NOT DISTINCT FROM r.BENEFICIARY_NAME)
GROUP BY BENEFICIARY_NAME, BENE_ACCOUNT_NO
UNION ALL
SELECT BENEFICIARY_NAME, BENE_ACCOUNT_NO, AMOUNT, {CONFLICT} FROM rows r
WHERE EXISTS (SELECT 1 FROM conflicted c WHERE c.BENEFICIARY_NAME IS NOT DISTINCT FROM r.BENEFICIARY_NAME)"""

RECON_PAYOUTS_BY_ACCOUNT_SQL = f"""WITH
paid AS (
  SELECT CASE WHEN BENEFICIARY_NAME = 'NA' THEN '' ELSE BENEFICIARY_NAME END AS BENEFICIARY_NAME,
         CASE WHEN BENEFICIARY_ACCOUNT = 'NA' THEN '' ELSE BENEFICIARY_ACCOUNT END AS BENEFICIARY_ACCOUNT,
         CASE WHEN STATUS = 'SUCCESS'
              THEN TRY_CAST(trim(replace(CASE WHEN AMOUNT = 'NA' THEN '' ELSE AMOUNT END, ',', '')) AS DECIMAL(28,6))
         END AS AMOUNT
  FROM bank_payouts WHERE STATUS = 'SUCCESS'
),
paid_totals AS (
  SELECT BENEFICIARY_NAME, BENEFICIARY_ACCOUNT, CAST(SUM(AMOUNT) AS DECIMAL(28,6)) AS AMOUNT
  FROM paid GROUP BY BENEFICIARY_NAME, BENEFICIARY_ACCOUNT
), {payables_cte("BENE_ACCOUNT_NO")},
rows AS (SELECT BENEFICIARY_NAME, BENE_ACCOUNT_NO, AMOUNT FROM payables),
conflicted AS (
  SELECT BENEFICIARY_NAME FROM rows GROUP BY BENEFICIARY_NAME HAVING COUNT(DISTINCT BENE_ACCOUNT_NO) > 1
),
owed AS (
  SELECT BENEFICIARY_NAME, BENE_ACCOUNT_NO, CAST(SUM(AMOUNT) AS DECIMAL(28,6)) AS AMOUNT FROM rows r
  WHERE NOT EXISTS (SELECT 1 FROM conflicted c WHERE c.BENEFICIARY_NAME IS NOT DISTINCT FROM r.BENEFICIARY_NAME)
  GROUP BY BENEFICIARY_NAME, BENE_ACCOUNT_NO
)
SELECT 1 AS side, BENEFICIARY_NAME, BENEFICIARY_ACCOUNT AS ACCOUNT, AMOUNT,
       CASE WHEN EXISTS (SELECT 1 FROM owed o WHERE o.BENEFICIARY_NAME = p.BENEFICIARY_NAME
                         AND o.BENE_ACCOUNT_NO = p.BENEFICIARY_ACCOUNT AND o.AMOUNT = p.AMOUNT)
            THEN NULL ELSE 'Match not Found' END AS reason
FROM paid_totals p
UNION ALL
SELECT 2, BENEFICIARY_NAME, BENE_ACCOUNT_NO, AMOUNT, {CONFLICT} FROM rows r
WHERE EXISTS (SELECT 1 FROM conflicted c WHERE c.BENEFICIARY_NAME IS NOT DISTINCT FROM r.BENEFICIARY_NAME)
UNION ALL
SELECT 2, BENEFICIARY_NAME, BENE_ACCOUNT_NO, AMOUNT, 'Match not Found' FROM owed o
WHERE NOT EXISTS (SELECT 1 FROM paid_totals p WHERE o.BENEFICIARY_NAME = p.BENEFICIARY_NAME
                  AND o.BENE_ACCOUNT_NO = p.BENEFICIARY_ACCOUNT AND o.AMOUNT = p.AMOUNT)"""
