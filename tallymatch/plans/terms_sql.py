"""Reference SQL (DuckDB dialect) for the queries of :mod:`tallymatch.plans.terms`."""

_AMOUNT = "CAST(TRY_CAST(trim(replace({c}, ',', '')) AS DECIMAL(28,6)) AS VARCHAR)"
_FILLED = "CASE WHEN {c} NOT IN ('', 'NA') THEN {c} END"
_DATE = "CAST(CAST(try_strptime({c}, '{format}') AS DATE) AS VARCHAR)"


def _stated(side: int, table: str, key: str, terms: dict[str, str]) -> str:
    return " UNION ALL ".join(
        f"SELECT {side} AS side, {key} AS id, '{term}' AS term, {value} AS value FROM {table}" for term, value in terms.items()
    )


_OURS = _stated(1, "loan_payables", "LENDER_LOAN_ID", {
    "amount": _AMOUNT.format(c="LOAN_AMOUNT"),
    "borrower": _FILLED.format(c="CUSTOMER_NAME"),
    "disbursal_date": _DATE.format(c="DISBURSAL_DATE", format="%Y-%m-%d"),
    "tenure": _FILLED.format(c="TENURE"),
})
_THEIRS = _stated(2, "portfolio_report", "Loan_Reference", {
    "amount": _AMOUNT.format(c="Loan_Amount"),
    "borrower": _FILLED.format(c="Borrower_Name"),
    "disbursal_date": _DATE.format(c="Disbursal_Date", format="%d/%m/%Y"),
    "tenure": _FILLED.format(c="Tenure_Months"),
})

COMPARE_LOAN_TERMS_SQL = f"""WITH stated AS ({_OURS} UNION ALL {_THEIRS}),
known AS (SELECT id, min(side) AS first_side, max(side) AS last_side FROM stated GROUP BY id),
lists AS (
  SELECT id, term,
         coalesce(list_sort(list(DISTINCT value) FILTER (WHERE side = 1 AND value IS NOT NULL)), []) AS values_1,
         coalesce(list_sort(list(DISTINCT value) FILTER (WHERE side = 2 AND value IS NOT NULL)), []) AS values_2
  FROM stated GROUP BY id, term
)
SELECT l.id AS LOAN_ID, l.term, l.values_1, l.values_2 FROM lists l JOIN known k ON k.id = l.id
WHERE k.first_side < k.last_side AND l.values_1 <> l.values_2
UNION ALL
SELECT id, 'id', CASE WHEN first_side = 1 THEN [id] ELSE [] END, CASE WHEN first_side = 2 THEN [id] ELSE [] END
FROM known WHERE first_side = last_side"""
