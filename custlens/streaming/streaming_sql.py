"""Independent SQL statements of the final results of the streaming jobs
that have no batch twin (DuckDB dialect), used by the tests."""

CURRENT_PLAN_SQL = """
SELECT customer_id, plan_id, plan_name, start_date FROM (
  SELECT s.customer_id, s.plan_id, p.plan_name, s.start_date,
         ROW_NUMBER() OVER (PARTITION BY s.customer_id
                            ORDER BY s.start_date DESC, s.plan_id DESC) AS rn
  FROM plan_changes s JOIN plans p ON s.plan_id = p.plan_id) x
WHERE rn = 1
"""

DAILY_LEDGER_TOTALS_ON_TIME_SQL = """
SELECT txn_date, CAST(COUNT(*) AS BIGINT) AS txn_count,
       CAST(COALESCE(SUM(CASE WHEN txn_type = 'deposit' THEN txn_amount END), 0) AS BIGINT)
         AS deposit_total,
       CAST(COALESCE(SUM(CASE WHEN txn_type IN ('withdrawal', 'purchase') THEN txn_amount END), 0)
         AS BIGINT) AS debit_total
FROM bank_txns
WHERE CAST(timezone('UTC', loaded_at) AS DATE) < txn_date + 8
GROUP BY txn_date
"""
