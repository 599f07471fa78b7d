"""Reference SQL (DuckDB dialect) for the queries of :mod:`tallymatch.plans.profile`."""

JOBS = {
    "book_vs_bank": ("book_receipts", "bank_statement"),
    "payouts": ("bank_payouts", "loan_payables"),
    "loans": ("loan_payables", "portfolio_report"),
}


def _job(name: str, left: str, right: str) -> str:
    def cells(table: str) -> str:
        return f"(UNPIVOT (SELECT * FROM {table}) ON COLUMNS(*) INTO NAME name VALUE value)"

    def names(table: str) -> str:
        return f"(SELECT column_name AS name FROM (DESCRIBE {table}))"

    def held(table: str) -> str:
        return f"(SELECT name, value, count(*) AS n FROM {cells(table)} WHERE value NOT IN ('', 'NA') GROUP BY ALL)"

    return f"""SELECT '{name}' AS job, a.name AS column_1, b.name AS column_2, count(r.value) AS shared_values,
       CAST(coalesce(sum(l.n) FILTER (WHERE r.value IS NOT NULL), 0) AS BIGINT) AS rows_1, CAST(coalesce(sum(r.n), 0) AS BIGINT) AS rows_2
FROM {names(left)} a CROSS JOIN {names(right)} b
LEFT JOIN {held(left)} l ON l.name = a.name
LEFT JOIN {held(right)} r ON r.name = b.name AND r.value = l.value
GROUP BY a.name, b.name"""


PROFILE_MATCH_COLUMNS_SQL = " UNION ALL ".join(_job(name, *sides) for name, sides in JOBS.items())
