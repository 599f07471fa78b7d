"""Reference SQL (DuckDB dialect) for the loans queries of :mod:`tallymatch.plans.loans`."""

from tallymatch.plans.payouts_sql import CONFLICT


def _parsed(table: str, key: str, amount: str) -> str:
    blank = "CASE WHEN {c} = 'NA' THEN '' ELSE {c} END"
    return (
        f"SELECT {blank.format(c=key)} AS {key}, "
        f"TRY_CAST(trim(replace({blank.format(c=amount)}, ',', '')) AS DECIMAL(28,6)) AS {amount} FROM {table}"
    )


def _side_ctes(name: str, table: str, key: str, amount: str) -> str:
    return f"""
{name} AS ({_parsed(table, key, amount)}),
{name}_conflicted AS (SELECT {key} FROM {name} GROUP BY {key} HAVING COUNT(DISTINCT {amount}) > 1),
{name}_quarantined AS (
  SELECT r.* FROM {name} r WHERE EXISTS (SELECT 1 FROM {name}_conflicted c WHERE c.{key} IS NOT DISTINCT FROM r.{key})
),
{name}_merged AS (
  SELECT DISTINCT r.* FROM {name} r
  WHERE NOT EXISTS (SELECT 1 FROM {name}_conflicted c WHERE c.{key} IS NOT DISTINCT FROM r.{key})
)"""


LOANS_CTE = _side_ctes("loans", "loan_payables", "LENDER_LOAN_ID", "LOAN_AMOUNT")
PORTFOLIO_CTE = _side_ctes("portfolio", "portfolio_report", "Loan_Reference", "Loan_Amount")
MATCH = "p.Loan_Reference = l.LENDER_LOAN_ID AND p.Loan_Amount = l.LOAN_AMOUNT"


def _check_unique(name: str, key: str, amount: str, cte: str) -> str:
    return f"""WITH {cte}
SELECT CAST(COUNT(DISTINCT ROW({key})) AS BIGINT) AS uid_count,
       CAST(COUNT(DISTINCT ROW({key}, {amount})) AS BIGINT) AS pair_count,
       COUNT(DISTINCT ROW({key})) = COUNT(DISTINCT ROW({key}, {amount})) AS is_unique
FROM {name}"""


PARSE_LOAN_AMOUNTS_SQL = _parsed("loan_payables", "LENDER_LOAN_ID", "LOAN_AMOUNT")

CHECK_UNIQUE_LOAN_FILE_SQL = _check_unique("loans", "LENDER_LOAN_ID", "LOAN_AMOUNT", LOANS_CTE)

CHECK_UNIQUE_PORTFOLIO_SQL = _check_unique("portfolio", "Loan_Reference", "Loan_Amount", PORTFOLIO_CTE)

DISTINCT_PER_UID_EXACT_SQL = f"""WITH {LOANS_CTE},
counts AS (SELECT LENDER_LOAN_ID AS k, CAST(COUNT(DISTINCT LOAN_AMOUNT) AS BIGINT) AS n FROM loans GROUP BY LENDER_LOAN_ID)
SELECT l.LENDER_LOAN_ID, l.LOAN_AMOUNT, c.n AS distinct_count
FROM loans l JOIN counts c ON c.k IS NOT DISTINCT FROM l.LENDER_LOAN_ID"""

FLAG_VALID_LOANS_SQL = f"""WITH {LOANS_CTE}
SELECT l.*, NOT EXISTS (SELECT 1 FROM loans_conflicted c WHERE c.LENDER_LOAN_ID IS NOT DISTINCT FROM l.LENDER_LOAN_ID)
  AS valid
FROM loans l"""

MERGE_UNIQUE_LOANS_SQL = f"WITH {LOANS_CTE} SELECT * FROM loans_merged"

MERGE_UNIQUE_PORTFOLIO_SQL = f"WITH {PORTFOLIO_CTE} SELECT * FROM portfolio_merged"

QUARANTINE_PORTFOLIO_CONFLICTS_SQL = f"WITH {PORTFOLIO_CTE} SELECT *, {CONFLICT} AS reason FROM portfolio_quarantined"

RECON_LOANS_SQL = f"""WITH {LOANS_CTE}, {PORTFOLIO_CTE}
SELECT 1 AS side, LENDER_LOAN_ID AS LOAN_ID, LOAN_AMOUNT AS AMOUNT,
       CASE WHEN EXISTS (SELECT 1 FROM portfolio_merged p WHERE {MATCH}) THEN NULL ELSE 'Match not Found' END
         AS reason
FROM loans_merged l
UNION ALL SELECT 1, LENDER_LOAN_ID, LOAN_AMOUNT, {CONFLICT} FROM loans_quarantined
UNION ALL SELECT 2, Loan_Reference, Loan_Amount, {CONFLICT} FROM portfolio_quarantined"""

RECON_LOANS_BOTH_SIDES_ALL_SQL = RECON_LOANS_SQL + f"""
UNION ALL SELECT 2, Loan_Reference, Loan_Amount, 'Match not Found' FROM portfolio_merged p
WHERE NOT EXISTS (SELECT 1 FROM loans_merged l WHERE {MATCH})"""

EXPORT_FIXED_WIDTH_SQL = f"""
WITH result AS ({RECON_LOANS_SQL}),
cells AS (
  SELECT coalesce(LOAN_ID, '') AS a, coalesce(CAST(AMOUNT AS VARCHAR), '') AS b, coalesce(reason, '') AS c FROM result
)
SELECT 'LOAN_ID' || repeat(' ', 13) || 'AMOUNT' || repeat(' ', 18) || 'reason' || repeat(' ', 34) AS line
UNION ALL SELECT repeat('-', 84)
UNION ALL
SELECT a || repeat(' ', greatest(0, 20 - length(a))) || b || repeat(' ', greatest(0, 24 - length(b)))
       || c || repeat(' ', greatest(0, 40 - length(c)))
FROM cells"""
