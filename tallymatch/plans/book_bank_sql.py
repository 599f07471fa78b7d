"""Reference SQL (DuckDB dialect) for the book-against-bank queries.

Each constant states, over views named after the input tables, exactly what
the query of the same name in :mod:`tallymatch.plans.book_bank` returns.
Tests run both and compare the rows.  DuckDB lists are 1-based and its
``\\b`` is an ASCII word boundary.
"""

NA_TO_EMPTY = "CASE WHEN {c} = 'NA' THEN '' ELSE {c} END AS {c}"


def _blank(*cols: str) -> str:
    return ", ".join(NA_TO_EMPTY.format(c=c) for c in cols)


def book_keys_cte(extra: str = "") -> str:
    """CTEs ``book_req`` and ``book_keys``; ``extra`` raw columns are carried along first."""
    return f"""
book_req AS (
  SELECT {extra}{_blank('paymenttype', 'receiptamount', 'transactionref', 'Account_No')} FROM book_receipts
), book_keys AS (
  SELECT *,
         CASE WHEN paymenttype = 'IFT' THEN Account_No WHEN paymenttype = 'NEFT' THEN transactionref END
           AS TRANSACTION_REF,
         TRY_CAST(trim(replace(receiptamount, ',', '')) AS DECIMAL(28,6)) AS AMOUNT
  FROM book_req
)"""


def bank_keys_cte(extra: str = "") -> str:
    """CTEs ``bank_req`` and ``bank_keys``; ``extra`` raw columns are carried along first."""
    return f"""
bank_req AS (
  SELECT {extra}{_blank('Description', 'Debit')} FROM bank_statement
), bank_keys AS (
  SELECT *,
         CASE WHEN instr(Description, 'NEFT') > 0
              THEN regexp_extract(Description, '\\bSBIN[A-Za-z0-9_]+', 0)
              ELSE string_split_regex(string_split(Description, 'TRANSFER TO')[2], '\\s+')[2] END
           AS TRANSACTION_REF,
         TRY_CAST(trim(replace(Debit, ',', '')) AS DECIMAL(28,6)) AS AMOUNT
  FROM bank_req
)"""


BOOK_KEYS_CTE = book_keys_cte()
BANK_KEYS_CTE = bank_keys_cte()

TOTALS_CTE = f"""{BOOK_KEYS_CTE}, {BANK_KEYS_CTE},
book_totals AS (
  SELECT TRANSACTION_REF, CAST(SUM(AMOUNT) AS DECIMAL(28,6)) AS AMOUNT FROM book_keys GROUP BY TRANSACTION_REF
), bank_totals AS (
  SELECT TRANSACTION_REF, CAST(SUM(AMOUNT) AS DECIMAL(28,6)) AS AMOUNT FROM bank_keys GROUP BY TRANSACTION_REF
)"""

EXACT = "b.TRANSACTION_REF = k.TRANSACTION_REF AND b.AMOUNT = k.AMOUNT"
TOLERANT = "b.TRANSACTION_REF = k.TRANSACTION_REF AND abs(b.AMOUNT - k.AMOUNT) <= 0.01"

KEEP_REQUIRED_COLUMNS_SQL = "SELECT paymenttype, receiptamount, transactionref, Account_No FROM book_receipts"

BLANK_NA_BOOK_SQL = f"SELECT {_blank('paymenttype', 'receiptamount', 'transactionref', 'Account_No')} FROM book_receipts"

DERIVE_BOOK_KEYS_SQL = f"WITH {BOOK_KEYS_CTE} SELECT * FROM book_keys"

DERIVE_BANK_KEYS_SQL = f"WITH {BANK_KEYS_CTE} SELECT * FROM bank_keys"

BANK_UNKEYED_LINES_SQL = f"""WITH {BANK_KEYS_CTE}
SELECT Description, Debit, TRANSACTION_REF, AMOUNT FROM bank_keys
WHERE TRANSACTION_REF IS NULL OR TRANSACTION_REF = ''"""

DEDUP_BOOK_ROWS_SQL = "SELECT DISTINCT * FROM book_receipts"

MERGE_SUM_BOOK_SQL = f"WITH {TOTALS_CTE} SELECT * FROM book_totals"

MERGE_SUM_BANK_SQL = f"WITH {TOTALS_CTE} SELECT * FROM bank_totals"

MATCH_BOOK_TO_BANK_SQL = f"""WITH {TOTALS_CTE}
SELECT * FROM book_totals k WHERE EXISTS (SELECT 1 FROM bank_totals b WHERE {EXACT})"""

MATCH_BOOK_TO_BANK_TOLERANCE_SQL = f"""WITH {TOTALS_CTE}
SELECT * FROM book_totals k WHERE EXISTS (SELECT 1 FROM bank_totals b WHERE {TOLERANT})"""

UNMATCHED_BANK_TOTALS_SQL = f"""WITH {TOTALS_CTE}
SELECT b.*, 'Match not Found' AS reason FROM bank_totals b
WHERE NOT EXISTS (SELECT 1 FROM book_totals k WHERE {EXACT})"""

UNMATCHED_BOOK_TOTALS_SQL = f"""WITH {TOTALS_CTE}
SELECT DISTINCT k.*, 'Match not Found' AS reason FROM book_totals k
WHERE NOT EXISTS (SELECT 1 FROM bank_totals b WHERE {EXACT})"""


def _recon(condition: str, book_cte: str = BOOK_KEYS_CTE, bank_cte: str = BANK_KEYS_CTE) -> str:
    return f"""WITH {book_cte}, {bank_cte},
book_totals AS (
  SELECT TRANSACTION_REF, CAST(SUM(AMOUNT) AS DECIMAL(28,6)) AS AMOUNT FROM book_keys GROUP BY TRANSACTION_REF
), bank_totals AS (
  SELECT TRANSACTION_REF, CAST(SUM(AMOUNT) AS DECIMAL(28,6)) AS AMOUNT FROM bank_keys GROUP BY TRANSACTION_REF
)
SELECT 1 AS side, TRANSACTION_REF, AMOUNT,
       CASE WHEN EXISTS (SELECT 1 FROM bank_totals b WHERE {condition}) THEN NULL ELSE 'Match not Found' END
         AS reason
FROM book_totals k"""


RECON_BOOK_VS_BANK_SQL = _recon(EXACT)

RECON_BOOK_VS_BANK_TOLERANCE_SQL = _recon(TOLERANT)

RECON_BOOK_VS_BANK_STRICT_KEYS_SQL = f"""WITH {BOOK_KEYS_CTE}, {BANK_KEYS_CTE},
book_totals AS (
  SELECT nullif(TRANSACTION_REF, '') AS TRANSACTION_REF, CAST(SUM(AMOUNT) AS DECIMAL(28,6)) AS AMOUNT
  FROM book_keys GROUP BY nullif(TRANSACTION_REF, '')
), bank_totals AS (
  SELECT nullif(TRANSACTION_REF, '') AS TRANSACTION_REF, CAST(SUM(AMOUNT) AS DECIMAL(28,6)) AS AMOUNT
  FROM bank_keys GROUP BY nullif(TRANSACTION_REF, '')
)
SELECT 1 AS side, TRANSACTION_REF, AMOUNT,
       CASE WHEN EXISTS (SELECT 1 FROM bank_totals b WHERE {EXACT}) THEN NULL ELSE 'Match not Found' END
         AS reason
FROM book_totals k"""

RECON_BOOK_VS_BANK_UNMERGED_SQL = f"""WITH {BOOK_KEYS_CTE}, {BANK_KEYS_CTE},
s1 AS (SELECT TRANSACTION_REF, AMOUNT FROM book_keys),
s2 AS (SELECT TRANSACTION_REF, AMOUNT FROM bank_keys)
SELECT 1 AS side, TRANSACTION_REF, AMOUNT, CAST(NULL AS VARCHAR) AS reason FROM s1 k
  WHERE EXISTS (SELECT 1 FROM s2 b WHERE {EXACT})
UNION ALL
SELECT DISTINCT 1, TRANSACTION_REF, AMOUNT, 'Match not Found' FROM s1 k
  WHERE NOT EXISTS (SELECT 1 FROM s2 b WHERE {EXACT})
UNION ALL
SELECT 2, TRANSACTION_REF, AMOUNT, 'Match not Found' FROM s2 b
  WHERE NOT EXISTS (SELECT 1 FROM s1 k WHERE {EXACT})"""

WRITE_RECON_OUTPUTS_SQL = f"""SELECT CASE WHEN reason IS NULL THEN 'matchedDF' ELSE 'unmatchedDF_1' END AS folder,
       TRANSACTION_REF, AMOUNT, reason
FROM ({RECON_BOOK_VS_BANK_SQL})"""

MATCH_BANK_LINES_BY_DATE_WINDOW_SQL = f"""WITH {book_keys_cte("valuedate, ")}, {bank_keys_cte("Txn_Date, ")}
SELECT Txn_Date, Description, Debit, TRANSACTION_REF FROM bank_keys b
WHERE EXISTS (
  SELECT 1 FROM book_keys k
  WHERE k.TRANSACTION_REF = b.TRANSACTION_REF
    AND abs(date_diff('day', CAST(try_strptime(k.valuedate, '%d-%m-%Y') AS DATE),
                             CAST(try_strptime(b.Txn_Date, '%d %b %Y') AS DATE))) <= 3
)"""

MATCH_RECEIPTS_WITHIN_RUPEE_SQL = f"""WITH {book_keys_cte("receiptid, ")}, {BANK_KEYS_CTE}
SELECT receiptid, TRANSACTION_REF, AMOUNT FROM book_keys k
WHERE EXISTS (SELECT 1 FROM bank_keys b WHERE b.TRANSACTION_REF = k.TRANSACTION_REF AND abs(b.AMOUNT - k.AMOUNT) <= 1)"""
