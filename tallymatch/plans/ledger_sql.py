"""Reference SQL (DuckDB dialect) for the return-flag queries of :mod:`tallymatch.plans.ledger`."""

from tallymatch.plans.payouts_sql import CONFLICT

RETURNFLAG_UNIQUE_CHECK_SQL = """
SELECT CAST(COUNT(DISTINCT ROW(l_orderkey)) AS BIGINT) AS uid_count,
       CAST(COUNT(DISTINCT ROW(l_orderkey, l_returnflag)) AS BIGINT) AS pair_count,
       COUNT(DISTINCT ROW(l_orderkey)) = COUNT(DISTINCT ROW(l_orderkey, l_returnflag)) AS is_unique
FROM lineitem"""

RETURNFLAG_QUARANTINE_SQL = f"""
WITH conflicted AS (
  SELECT l_orderkey FROM lineitem GROUP BY l_orderkey HAVING COUNT(DISTINCT l_returnflag) > 1
)
SELECT DISTINCT l_orderkey, l_returnflag, CAST(NULL AS VARCHAR) AS reason FROM lineitem
WHERE l_orderkey NOT IN (SELECT l_orderkey FROM conflicted)
UNION ALL
SELECT l_orderkey, l_returnflag, {CONFLICT} FROM lineitem
WHERE l_orderkey IN (SELECT l_orderkey FROM conflicted)"""
