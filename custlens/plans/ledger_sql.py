"""Independent SQL statements of the ledger and data-quality questions
(DuckDB dialect) over ``bank_txns``, ``purchases`` and ``plan_changes``,
used by the tests. First month 2022-01-31, balance date 2023-06-30."""

TXN_TYPE_SUMMARY_SQL = """
SELECT txn_type, CAST(COUNT(*) AS BIGINT) AS unique_count,
       CAST(SUM(txn_amount) AS BIGINT) AS amount_total
FROM bank_txns GROUP BY txn_type
"""

_DEPOSITORS = """
SELECT customer_id, COUNT(*) AS c, SUM(txn_amount) AS s
FROM bank_txns WHERE txn_type = 'deposit' GROUP BY customer_id
"""

AVG_DEPOSITS_SQL = f"""
SELECT CAST(SUM(c) // COUNT(*) AS BIGINT) AS avg_deposit_count,
       CAST(SUM(s) // COUNT(s) AS BIGINT) AS avg_deposit_total
FROM ({_DEPOSITORS}) d
"""

AVG_DEPOSITS_EXACT_SQL = f"""
SELECT AVG(CAST(c AS DOUBLE)) AS avg_deposit_count, AVG(CAST(s AS DOUBLE)) AS avg_deposit_total
FROM ({_DEPOSITORS}) d
"""

_ACTIVE = """
WITH g AS (
  SELECT customer_id, month(txn_date) AS m,
         COUNT(*) FILTER (WHERE txn_type = 'deposit') AS d,
         COUNT(*) FILTER (WHERE txn_type = 'purchase') AS p,
         COUNT(*) FILTER (WHERE txn_type = 'withdrawal') AS w
  FROM bank_txns GROUP BY 1, 2)
SELECT CAST(m AS INTEGER) AS months, CAST(COUNT(*) AS BIGINT) AS customer_count
FROM g WHERE d > 1 AND (p {cmp} 1 OR w {cmp} 1) GROUP BY 1
"""
MONTHLY_ACTIVE_CUSTOMERS_SQL = _ACTIVE.format(cmp="=")
MONTHLY_ACTIVE_CUSTOMERS_AT_LEAST_SQL = _ACTIVE.format(cmp=">=")

CUSTOMER_MONTH_SPINE_SQL = """
WITH months AS (
  SELECT CAST(last_day(m) AS DATE) AS end_date
  FROM generate_series(TIMESTAMP '2022-01-01',
                       GREATEST(TIMESTAMP '2022-01-01',
                                CAST((SELECT MAX(txn_date) FROM bank_txns) AS TIMESTAMP)),
                       INTERVAL 1 MONTH) t(m))
SELECT c.customer_id, months.end_date
FROM (SELECT DISTINCT customer_id FROM bank_txns) c, months
"""

MONTHLY_CLOSING_BALANCE_SQL = f"""
WITH spine AS ({CUSTOMER_MONTH_SPINE_SQL}),
flows AS (
  SELECT customer_id, CAST(last_day(txn_date) AS DATE) AS end_date,
         SUM(CASE WHEN txn_type IN ('withdrawal', 'purchase') THEN -txn_amount
                  ELSE txn_amount END) AS flow
  FROM bank_txns WHERE txn_date >= DATE '2022-01-01' GROUP BY 1, 2)
SELECT s.customer_id, s.end_date, CAST(COALESCE(f.flow, 0) AS BIGINT) AS transactions,
       CAST(SUM(f.flow) OVER (PARTITION BY s.customer_id ORDER BY s.end_date
                              ROWS UNBOUNDED PRECEDING) AS BIGINT) AS closing_balance
FROM spine s LEFT JOIN flows f ON s.customer_id = f.customer_id AND s.end_date = f.end_date
"""

_GROWTH = f"""
WITH b AS ({MONTHLY_CLOSING_BALANCE_SQL}),
p AS (
  SELECT customer_id, closing_balance AS cur,
         LEAD(closing_balance) OVER (PARTITION BY customer_id ORDER BY end_date) AS nxt
  FROM b),
g AS (
  SELECT DISTINCT customer_id FROM p
  WHERE cur IS NOT NULL AND cur <> 0 AND nxt IS NOT NULL
    AND {{test}})
SELECT 100.0 * (SELECT COUNT(*) FROM g)
       / (SELECT COUNT(DISTINCT customer_id) FROM bank_txns) AS pct_customers
"""
BALANCE_GROWTH_SHARE_SQL = _GROWTH.format(
    test="CASE WHEN cur > 0 THEN 100 * (nxt - cur) > 5 * cur ELSE 100 * (nxt - cur) < 5 * cur END")
BALANCE_GROWTH_SHARE_ABS_SQL = _GROWTH.format(test="100 * (nxt - cur) > 5 * ABS(cur)")

BALANCE_AS_OF_SQL = """
SELECT customer_id,
       CAST(COUNT(*) FILTER (WHERE txn_date <= DATE '2023-06-30') AS BIGINT) AS txn_count,
       CAST(SUM(CASE WHEN txn_type IN ('withdrawal', 'purchase') THEN -txn_amount
                     ELSE txn_amount END) FILTER (WHERE txn_date <= DATE '2023-06-30')
            AS BIGINT) AS balance
FROM bank_txns GROUP BY customer_id
"""

MONTHLY_BALANCE_OVERVIEW_SQL = f"""
WITH b AS ({MONTHLY_CLOSING_BALANCE_SQL})
SELECT end_date, CAST(COUNT(closing_balance) AS BIGINT) AS customers_with_balance,
       CAST(SUM(closing_balance) AS BIGINT) AS total_balance,
       CAST(COUNT(*) FILTER (WHERE closing_balance < 0) AS BIGINT) AS negative_customers,
       CAST(SUM(transactions) AS BIGINT) AS net_flow
FROM b GROUP BY end_date
"""

LEDGER_DUPLICATE_REPORT_SQL = """
SELECT customer_id, txn_date, txn_type, txn_amount, loaded_at, CAST(COUNT(*) AS BIGINT) AS copies
FROM bank_txns GROUP BY ALL HAVING COUNT(*) > 1
"""

LATE_ARRIVALS_BY_MONTH_SQL = """
WITH r AS (
  SELECT 'bank_txns' AS source_table, txn_date AS d, loaded_at FROM bank_txns
  UNION ALL SELECT 'purchases', order_date, loaded_at FROM purchases
  UNION ALL SELECT 'plan_changes', start_date, loaded_at FROM plan_changes),
x AS (SELECT source_table, d,
             CAST(CAST(timezone('UTC', loaded_at) AS DATE) - d AS INTEGER) AS delay FROM r)
SELECT source_table, CAST(date_trunc('month', d) AS DATE) AS month,
       CAST(COUNT(*) AS BIGINT) AS total_rows,
       CAST(COUNT(*) FILTER (WHERE delay > 7) AS BIGINT) AS late_rows,
       MAX(delay) AS max_delay_days
FROM x GROUP BY 1, 2
"""

AVERAGE_DAILY_BALANCE_SQL = """
WITH amounts AS (
  SELECT customer_id, txn_date,
         CASE WHEN txn_type IN ('withdrawal', 'purchase') THEN -txn_amount ELSE txn_amount END AS amount
  FROM bank_txns WHERE txn_amount IS NOT NULL),
days AS (
  SELECT customer_id, CAST(UNNEST(generate_series(
    date_trunc('month', first), last_day((SELECT MAX(txn_date) FROM bank_txns)), INTERVAL 1 DAY)) AS DATE) AS day
  FROM (SELECT customer_id, MIN(txn_date) AS first FROM amounts GROUP BY 1)),
flows AS (SELECT customer_id, txn_date AS day, SUM(amount) AS flow FROM amounts GROUP BY 1, 2),
balances AS (
  SELECT d.customer_id, d.day, SUM(COALESCE(flow, 0)) OVER (PARTITION BY d.customer_id ORDER BY d.day) AS balance
  FROM days d LEFT JOIN flows f ON d.customer_id = f.customer_id AND d.day = f.day)
SELECT customer_id, CAST(date_trunc('month', day) AS DATE) AS month, CAST(AVG(balance) AS DOUBLE) AS average_balance,
       CAST(MIN(balance) AS BIGINT) AS lowest_balance, CAST(COUNT(*) FILTER (balance < 0) AS INT) AS overdrawn_days
FROM balances GROUP BY 1, 2
"""

UNUSUAL_TRANSACTIONS_SQL = """
WITH known AS (SELECT * FROM bank_txns WHERE txn_amount IS NOT NULL),
history AS (
  SELECT d.customer_id, d.txn_date, MEDIAN(h.txn_amount) AS usual_amount, COUNT(*) AS earlier_txns
  FROM (SELECT DISTINCT customer_id, txn_date FROM known) d
  JOIN known h ON h.customer_id = d.customer_id AND h.txn_date BETWEEN d.txn_date - 90 AND d.txn_date - 1
  GROUP BY 1, 2)
SELECT customer_id, txn_date, txn_type, txn_amount, loaded_at, usual_amount, earlier_txns
FROM known JOIN history USING (customer_id, txn_date) WHERE earlier_txns >= 5 AND txn_amount > 10 * usual_amount
"""
