"""Reference SQL (DuckDB dialect) for the queries of :mod:`tallymatch.plans.settlement`."""

_MONEY = "TRY_CAST(trim(replace({c}, ',', '')) AS DECIMAL(28,6))"

SETTLE_LOANS_FROM_PAYOUTS_SQL = f"""WITH
due AS (
  SELECT concat_ws('', CASE WHEN MERCHANT_BENE = 'NA' THEN '' ELSE MERCHANT_BENE END,
                       CASE WHEN CUSTOMER_BENE = 'NA' THEN '' ELSE CUSTOMER_BENE END) AS name,
         LENDER_LOAN_ID AS id, CAST(try_strptime(DISBURSAL_DATE, '%Y-%m-%d') AS DATE) AS day,
         {_MONEY.format(c="MERCHANT_PAYABLE")} + {_MONEY.format(c="CUSTOMER_PAYABLE")} AS amount
  FROM loan_payables
),
sent AS (
  SELECT BENEFICIARY_NAME AS name, PAYOUT_ID AS id, CAST(try_strptime(TXN_DATE, '%d-%m-%Y') AS DATE) AS day,
         {_MONEY.format(c="AMOUNT")} AS amount
  FROM bank_payouts WHERE STATUS = 'SUCCESS'
),
loans AS (
  SELECT *, SUM(amount) OVER (PARTITION BY name ORDER BY day NULLS LAST, id, amount ROWS UNBOUNDED PRECEDING) AS upto
  FROM due WHERE amount > 0
),
payouts AS (
  SELECT *, SUM(amount) OVER (PARTITION BY name ORDER BY day NULLS LAST, id, amount ROWS UNBOUNDED PRECEDING) AS upto
  FROM sent WHERE amount > 0
),
loan_sums AS (SELECT name, SUM(amount) AS total FROM loans GROUP BY name),
payout_sums AS (SELECT name, SUM(amount) AS total FROM payouts GROUP BY name),
parts AS (
  SELECT l.name, l.id AS loan, p.id AS payout, least(l.upto, p.upto) - greatest(l.upto - l.amount, p.upto - p.amount) AS part
  FROM loans l JOIN payouts p ON p.name = l.name AND p.upto > l.upto - l.amount AND l.upto > p.upto - p.amount
  UNION ALL
  SELECT l.name, l.id, NULL, l.upto - greatest(l.upto - l.amount, coalesce(s.total, 0))
  FROM loans l LEFT JOIN payout_sums s ON s.name = l.name
  UNION ALL
  SELECT p.name, NULL, p.id, p.upto - greatest(p.upto - p.amount, coalesce(s.total, 0))
  FROM payouts p LEFT JOIN loan_sums s ON s.name = p.name
)
SELECT name AS BENEFICIARY_NAME, loan AS LENDER_LOAN_ID, payout AS PAYOUT_ID, CAST(part AS DECIMAL(28,6)) AS AMOUNT
FROM parts WHERE part > 0"""
