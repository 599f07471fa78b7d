"""Reference SQL (DuckDB dialect) for the queries of :mod:`tallymatch.plans.follow_up`."""

from tallymatch.plans.book_bank_sql import BANK_KEYS_CTE, bank_keys_cte, book_keys_cte
from tallymatch.plans.loans_sql import RECON_LOANS_SQL
from tallymatch.plans.payouts_sql import CONFLICT, RECON_PAYOUTS_SQL, payables_cte

TRACE_BOOK_EXCEPTIONS_SQL = f"""WITH {book_keys_cte("receiptid, ")}, {BANK_KEYS_CTE},
totals AS (SELECT TRANSACTION_REF AS ref, CAST(SUM(AMOUNT) AS DECIMAL(28,6)) AS total FROM book_keys GROUP BY ALL),
reported AS (SELECT TRANSACTION_REF AS ref, CAST(SUM(AMOUNT) AS DECIMAL(28,6)) AS total FROM bank_keys GROUP BY ALL)
SELECT k.receiptid, k.TRANSACTION_REF, k.AMOUNT, t.total AS book_total, r.ref IS NOT NULL AS in_bank,
       r.total AS bank_total, CAST(t.total - r.total AS DECIMAL(28,6)) AS difference
FROM book_keys k
JOIN totals t ON t.ref IS NOT DISTINCT FROM k.TRANSACTION_REF
LEFT JOIN reported r ON r.ref = k.TRANSACTION_REF
WHERE (t.total = r.total) IS NOT TRUE"""

LOAN_RECON_STATUS_SQL = f"""WITH {payables_cte("LENDER_LOAN_ID", "LOAN_AMOUNT")},
rows AS (
  SELECT CASE WHEN LENDER_LOAN_ID = 'NA' THEN '' ELSE LENDER_LOAN_ID END AS LOAN_ID,
         TRY_CAST(trim(replace(CASE WHEN LOAN_AMOUNT = 'NA' THEN '' ELSE LOAN_AMOUNT END, ',', '')) AS DECIMAL(28,6)) AS LOAN_AMOUNT,
         BENEFICIARY_NAME
  FROM payables
),
loan_result AS (SELECT DISTINCT LOAN_ID, AMOUNT, coalesce(reason, 'matched') AS outcome FROM ({RECON_LOANS_SQL}) WHERE side = 1),
payout_result AS (
  SELECT DISTINCT BENEFICIARY_NAME, coalesce(reason, 'matched') AS outcome FROM ({RECON_PAYOUTS_SQL})
  WHERE side = 1 AND (reason IS NULL OR reason = {CONFLICT})
)
SELECT r.LOAN_ID, r.LOAN_AMOUNT, r.BENEFICIARY_NAME, l.outcome AS portfolio_outcome,
       coalesce(p.outcome, 'Match not Found') AS payout_outcome
FROM rows r
LEFT JOIN loan_result l ON l.LOAN_ID IS NOT DISTINCT FROM r.LOAN_ID AND l.AMOUNT IS NOT DISTINCT FROM r.LOAN_AMOUNT
LEFT JOIN payout_result p ON p.BENEFICIARY_NAME = r.BENEFICIARY_NAME"""


AGE_OPEN_REFERENCES_SQL = f"""WITH {book_keys_cte("valuedate, ")}, {bank_keys_cte("Txn_Date, ")},
moves AS (
  SELECT TRANSACTION_REF AS ref, CAST(try_strptime(valuedate, '%d-%m-%Y') AS DATE) AS day, AMOUNT AS amount, 1 AS booked FROM book_keys
  UNION ALL
  SELECT TRANSACTION_REF, CAST(try_strptime(Txn_Date, '%d %b %Y') AS DATE), -AMOUNT, 0 FROM bank_keys
),
taking_part AS (SELECT * FROM moves WHERE ref <> '' AND day IS NOT NULL AND amount IS NOT NULL),
ends AS (
  SELECT ref, day, SUM(SUM(amount)) OVER (PARTITION BY ref ORDER BY day) AS balance FROM taking_part
  WHERE ref IN (SELECT ref FROM taking_part WHERE booked = 1) GROUP BY ref, day
),
opened AS (
  SELECT ref, day FROM (SELECT *, lag(balance, 1, 0) OVER (PARTITION BY ref ORDER BY day) AS before FROM ends) WHERE balance <> 0 AND before = 0
),
periods AS (
  SELECT ref, day, (SELECT min(e.day) FROM ends e WHERE e.ref = o.ref AND e.day > o.day AND e.balance = 0) AS settled FROM opened o
)
SELECT ref AS TRANSACTION_REF, day AS opened_on, settled AS settled_on,
       (SELECT CAST(arg_max(e.balance, e.day) AS DECIMAL(28,6)) FROM ends e
        WHERE e.ref = p.ref AND e.day >= p.day AND (p.settled IS NULL OR e.day < p.settled)) AS balance
FROM periods p"""

MATCH_UNKEYED_RECEIPTS_SQL = f"""WITH {book_keys_cte("receiptid, valuedate, ")}, {bank_keys_cte("Txn_Date, Description AS exported, ")},
receipts AS (
  SELECT DISTINCT receiptid, AMOUNT, CAST(try_strptime(valuedate, '%d-%m-%Y') AS DATE) AS day FROM book_keys WHERE coalesce(TRANSACTION_REF, '') = ''
),
lines AS (
  SELECT row_number() OVER () AS line, AMOUNT, CAST(try_strptime(Txn_Date, '%d %b %Y') AS DATE) AS day, Txn_Date, exported
  FROM bank_keys WHERE coalesce(TRANSACTION_REF, '') = ''
),
pairs AS (
  SELECT r.receiptid, r.AMOUNT, l.line, l.Txn_Date, l.exported
  FROM receipts r LEFT JOIN lines l ON l.AMOUNT = r.AMOUNT AND abs(date_diff('day', l.day, r.day)) <= 3
)
SELECT receiptid, AMOUNT, Txn_Date, exported AS Description,
       line IS NOT NULL AND count(*) OVER (PARTITION BY receiptid) = 1 AND count(*) OVER (PARTITION BY line) = 1 AS certain
FROM pairs"""
