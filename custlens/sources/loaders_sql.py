"""Independent SQL statements of what the loading jobs must produce
(DuckDB dialect, over the delivered tables), used by the tests."""

LOAD_LOYALTY_TABLES_SQL = """
SELECT 'menu' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM menu
UNION ALL SELECT 'purchases', COUNT(*) FROM purchases
UNION ALL SELECT 'members', COUNT(*) FROM members
"""

LOAD_SUBSCRIPTION_TABLES_SQL = """
SELECT 'plans' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM plans
UNION ALL SELECT 'plan_changes', COUNT(*) FROM plan_changes
"""

LOAD_BANK_TABLES_SQL = """
SELECT 'regions' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM regions
UNION ALL SELECT 'node_allocations', COUNT(*) FROM node_allocations
UNION ALL SELECT 'bank_txns', COUNT(*) FROM bank_txns
"""

APPEND_LEDGER_BATCHES_SQL = """
SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS batch_day,
       CAST(COUNT(*) AS BIGINT) AS rows_appended
FROM bank_txns GROUP BY 1
"""

INGEST_LEDGER_FEED_SQL = """
SELECT feed_row_id, CAST(trim(customer_id) AS BIGINT) AS customer_id,
       CAST(trim(txn_date) AS DATE) AS txn_date, lower(trim(txn_type)) AS txn_type,
       CAST(trim(txn_amount) AS INTEGER) AS txn_amount
FROM ledger_feed
WHERE regexp_full_match(trim(customer_id), '[0-9]{1,18}')
  AND regexp_full_match(trim(txn_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND try_strptime(trim(txn_date), '%Y-%m-%d') IS NOT NULL
  AND lower(trim(txn_type)) IN ('deposit', 'purchase', 'withdrawal')
  AND regexp_full_match(trim(txn_amount), '[0-9]+')
  AND TRY_CAST(trim(txn_amount) AS DECIMAL(38, 0)) <= 2147483647
"""

MERGE_PLAN_CHANGES_SQL = """
SELECT customer_id, plan_id, start_date, MIN(loaded_at) AS first_loaded_at
FROM plan_changes GROUP BY 1, 2, 3
"""

UPSERT_MEMBERS_SQL = """
SELECT customer_id, MIN(join_date) AS join_date FROM members GROUP BY 1
"""

POST_LEDGER_FEED_SQL = """
WITH clean AS (
  SELECT file_name, trim(customer_id, ' ') AS c, trim(txn_date, ' ') AS d, lower(trim(txn_type, ' ')) AS t, trim(txn_amount, ' ') AS a FROM ledger_feed),
valid AS (
  SELECT file_name, CAST(c AS BIGINT) AS c, CAST(d AS DATE) AS d, t, CAST(a AS BIGINT) AS a FROM clean
  WHERE regexp_full_match(c, '[0-9]{1,18}') AND regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(d AS DATE) IS NOT NULL
    AND t IN ('deposit', 'purchase', 'withdrawal') AND regexp_full_match(a, '[0-9]+') AND TRY_CAST(a AS HUGEINT) <= 2147483647),
posted AS (
  SELECT c, t, a, MAX(n) AS n FROM (SELECT c, d, t, a, COUNT(*) AS n FROM valid GROUP BY c, d, t, a, file_name) GROUP BY c, d, t, a),
moves AS (
  SELECT customer_id, CASE WHEN txn_type IN ('withdrawal', 'purchase') THEN -txn_amount ELSE txn_amount END AS before, 0 AS n, 0 AS after FROM bank_txns
  UNION ALL SELECT c, 0, n, n * CASE WHEN t = 'deposit' THEN a ELSE -a END FROM posted)
SELECT customer_id, CAST(COALESCE(SUM(before), 0) AS BIGINT) AS opening_balance, CAST(SUM(n) AS BIGINT) AS posted_txns,
       CAST(SUM(after) AS BIGINT) AS posted_amount, CAST(COALESCE(SUM(before), 0) + SUM(after) AS BIGINT) AS closing_balance
FROM moves GROUP BY 1
"""
