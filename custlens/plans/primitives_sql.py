"""Independent SQL statements of the building-block questions in
``primitives.py`` (DuckDB dialect), used by the tests."""

TABLE_SCAN_SQL = "SELECT * FROM regions"
TYPED_LOAD_SQL = "SELECT * FROM node_allocations"
APPEND_BATCHES_SQL = "SELECT * FROM bank_txns"
REPLACE_TABLE_SQL = "SELECT * FROM regions"

TEMP_RESULT_SQL = """
WITH f AS (
  SELECT customer_id, last_day(txn_date) AS end_date,
         SUM(CASE WHEN txn_type IN ('withdrawal', 'purchase') THEN -txn_amount
                  ELSE txn_amount END) AS flow
  FROM bank_txns GROUP BY 1, 2)
SELECT customer_id, COUNT(*) AS negative_months FROM f WHERE flow < 0 GROUP BY 1
"""

PROJECT_ALIAS_SQL = "SELECT *, CAST(price AS BIGINT) * 10 AS base_points FROM menu"

FILTER_COMPARE_SQL = """
SELECT * FROM bank_txns
WHERE txn_amount >= 900 AND txn_date > DATE '2022-12-31' AND txn_date <= DATE '2023-12-31'
  AND txn_type <> 'refund'
"""

FILTER_BOOLEAN_SQL = """
SELECT * FROM bank_txns
WHERE (txn_type = 'deposit' AND txn_amount > 950) OR (txn_type = 'purchase' AND txn_amount < 5)
"""

FILTER_IN_LIST_SQL = "SELECT * FROM plan_changes WHERE plan_id IN (1, 2, 3)"

FILTER_BETWEEN_SQL = """
SELECT p.customer_id, p.order_date, p.product_id, m.join_date
FROM purchases p JOIN members m ON p.customer_id = m.customer_id
WHERE p.order_date BETWEEN m.join_date AND m.join_date + 6
"""

FILTER_NULL_SQL = """
SELECT * FROM node_allocations WHERE end_date IS NULL AND start_date IS NOT NULL
"""

CASE_WHEN_SQL = """
SELECT customer_id, txn_date, txn_type,
       CASE WHEN txn_type = 'deposit' THEN 'in'
            WHEN txn_type IN ('withdrawal', 'purchase') THEN 'out' END AS direction
FROM bank_txns
"""

CTE_CHAIN_SQL = """
WITH d AS (SELECT customer_id, COUNT(*) AS n, SUM(txn_amount) AS total
           FROM bank_txns WHERE txn_type = 'deposit' GROUP BY 1),
big AS (SELECT * FROM d WHERE total > 10000)
SELECT n, COUNT(*) AS customers FROM big GROUP BY n
"""

SCALAR_SUBQUERY_SQL = """
WITH t AS (SELECT customer_id, SUM(txn_amount) AS total
           FROM bank_txns WHERE txn_type = 'deposit' GROUP BY 1)
SELECT * FROM t WHERE total > (SELECT AVG(total) FROM t)
"""

JOIN_INNER_SQL = """
SELECT p.customer_id, p.order_date, m.product_name, m.price
FROM purchases p JOIN menu m ON p.product_id = m.product_id
"""

JOIN_MULTIWAY_THETA_SQL = """
SELECT p.customer_id, p.order_date, m.product_name, m.price, b.join_date
FROM purchases p JOIN menu m ON p.product_id = m.product_id
JOIN members b ON p.customer_id = b.customer_id
WHERE p.order_date < b.join_date
"""

JOIN_LEFT_SQL = """
SELECT c.customer_id, c.plan_id, c.start_date, p.plan_name
FROM plan_changes c LEFT JOIN plans p ON c.plan_id = p.plan_id
"""

JOIN_ASOF_SQL = """
WITH pairs AS (
  SELECT p.customer_id, b.join_date, p.order_date
  FROM purchases p JOIN members b ON p.customer_id = b.customer_id
  WHERE p.order_date >= b.join_date),
m AS (SELECT customer_id, MIN(order_date) AS d FROM pairs GROUP BY 1)
SELECT DISTINCT pairs.customer_id, pairs.join_date, pairs.order_date
FROM pairs JOIN m ON pairs.customer_id = m.customer_id AND pairs.order_date = m.d
"""

JOIN_RANGE_SQL = """
WITH bands AS (SELECT range * 100 AS lo, range * 100 + 99 AS hi FROM range(10))
SELECT CAST(lo AS INTEGER) AS lo, CAST(hi AS INTEGER) AS hi, COUNT(t.txn_amount) AS txn_count
FROM bands LEFT JOIN bank_txns t ON t.txn_amount BETWEEN bands.lo AND bands.hi
GROUP BY lo, hi
"""

JOIN_EXISTENCE_SQL = """
SELECT customer_id, order_date, product_id,
       customer_id IN (SELECT customer_id FROM members) AS is_member
FROM purchases
"""

JOIN_SELF_SQL = """
WITH t AS (SELECT customer_id, MIN(start_date) AS trial_date FROM plan_changes
           WHERE plan_id = 0 GROUP BY 1),
a AS (SELECT customer_id, MIN(start_date) AS annual_date FROM plan_changes
      WHERE plan_id = 3 GROUP BY 1)
SELECT t.customer_id, t.trial_date, a.annual_date,
       CAST(a.annual_date - t.trial_date AS INTEGER) AS days
FROM t JOIN a ON t.customer_id = a.customer_id
"""

AGG_GROUP_SQL = """
SELECT product_id, CAST(year(order_date) AS INTEGER) AS year, COUNT(*) AS purchases
FROM purchases GROUP BY 1, 2
"""

AGG_GLOBAL_SQL = """
SELECT COUNT(*) AS rows, CAST(SUM(txn_amount) AS BIGINT) AS amount
FROM bank_txns WHERE txn_type = 'refund' AND txn_amount > 1000000
"""

AGG_COUNT_SQL = """
SELECT COUNT(*) AS all_rows, COUNT(txn_amount) AS with_amount, COUNT(txn_type) AS with_type
FROM bank_txns
"""

AGG_COUNT_DISTINCT_SQL = """
SELECT txn_type, COUNT(DISTINCT customer_id) AS customers FROM bank_txns GROUP BY 1
"""

AGG_SUM_SQL = "SELECT customer_id, SUM(txn_amount) AS amount FROM bank_txns GROUP BY 1"

AGG_AVG_SQL = """
SELECT txn_type, AVG(txn_amount) AS avg_amount,
       SUM(txn_amount) // NULLIF(COUNT(txn_amount), 0) AS avg_amount_int
FROM bank_txns GROUP BY 1
"""

AGG_MIN_MAX_SQL = """
SELECT customer_id, MIN(txn_date) AS first_date, MAX(txn_date) AS last_date
FROM bank_txns GROUP BY 1
"""

AGG_CONDITIONAL_SQL = """
SELECT customer_id,
       SUM(CASE WHEN txn_type = 'deposit' THEN txn_amount END) AS deposits,
       SUM(CASE WHEN txn_type = 'withdrawal' THEN txn_amount END) AS withdrawals,
       SUM(CASE WHEN txn_type = 'purchase' THEN txn_amount END) AS purchases,
       SUM(CASE WHEN txn_type IN ('withdrawal', 'purchase') THEN -txn_amount
                ELSE txn_amount END) AS net
FROM bank_txns GROUP BY 1
"""

AGG_TWO_LEVEL_SQL = """
WITH per AS (SELECT customer_id, COUNT(*) AS deposits FROM bank_txns
             WHERE txn_type = 'deposit' GROUP BY 1)
SELECT deposits, COUNT(*) AS customers FROM per WHERE deposits >= 2 GROUP BY 1
"""

DISTINCT_ROWS_SQL = "SELECT DISTINCT customer_id, region_id FROM node_allocations"

_MONTHLY = """
SELECT customer_id, CAST(date_trunc('month', txn_date) AS DATE) AS month,
       SUM(txn_amount) AS amount
FROM bank_txns GROUP BY 1, 2
"""

WINDOW_DENSE_RANK_SQL = f"""
WITH m AS ({_MONTHLY})
SELECT *, CAST(DENSE_RANK() OVER (PARTITION BY customer_id ORDER BY amount DESC NULLS LAST)
               AS INTEGER) AS rank
FROM m
"""

WINDOW_OVER_AGGREGATE_SQL = """
SELECT customer_id, product_id, COUNT(*) AS purchases,
       CAST(DENSE_RANK() OVER (PARTITION BY customer_id ORDER BY COUNT(*) DESC) AS INTEGER)
         AS rank
FROM purchases GROUP BY 1, 2
"""

WINDOW_LEAD_SQL = """
WITH pos AS (SELECT DISTINCT customer_id, start_date, plan_id FROM plan_changes
             WHERE plan_id IS NOT NULL)
SELECT customer_id, plan_id, start_date,
       LEAD(plan_id) OVER w AS next_plan_id, LEAD(start_date) OVER w AS next_start_date
FROM pos WINDOW w AS (PARTITION BY customer_id ORDER BY start_date, plan_id)
"""

WINDOW_RUNNING_SUM_SQL = f"""
WITH m AS ({_MONTHLY})
SELECT *, SUM(amount) OVER (PARTITION BY customer_id ORDER BY month
                            ROWS UNBOUNDED PRECEDING) AS running_amount
FROM m
"""

WINDOW_PERCENTILE_SQL = """
SELECT txn_type, CAST(quantile_cont(txn_amount, 0.5) AS DOUBLE) AS median_amount
FROM bank_txns GROUP BY 1
"""

SORT_ROWS_SQL = "SELECT * FROM regions ORDER BY region_name DESC"

TOP_PER_GROUP_SQL = """
WITH c AS (SELECT region_id, node_id, COUNT(*) AS allocations
           FROM node_allocations GROUP BY 1, 2)
SELECT * FROM c
WHERE allocations = (SELECT MAX(allocations) FROM c c2 WHERE c2.region_id = c.region_id)
"""

UNION_ALL_SQL = """
SELECT customer_id, txn_date AS event_date, 'txn' AS kind FROM bank_txns
UNION ALL
SELECT customer_id, start_date, 'allocation' FROM node_allocations
"""

BUCKET_SERIES_SQL = """
WITH l AS (SELECT MAX(end_date - start_date) AS m FROM node_allocations
           WHERE end_date < DATE '9999-12-31'),
n AS (SELECT GREATEST(1, CAST(CEIL(m / 30.0) AS INTEGER)) AS n FROM l)
SELECT CAST(CASE WHEN b = 0 THEN 0 ELSE b * 30 + 1 END AS INTEGER) AS start_period,
       CAST((b + 1) * 30 AS INTEGER) AS end_period
FROM generate_series(0, (SELECT n FROM n) - 1) t(b)
"""

MONTH_SPINE_SQL = """
SELECT r.region_id, CAST(last_day(m) AS DATE) AS end_date
FROM (SELECT DISTINCT region_id FROM node_allocations) r,
     generate_series(
       CAST(date_trunc('month', (SELECT MIN(start_date) FROM node_allocations)) AS TIMESTAMP),
       CAST((SELECT MAX(start_date) FROM node_allocations) AS TIMESTAMP),
       INTERVAL 1 MONTH) t(m)
"""

DATE_PARTS_SQL = """
SELECT CAST(year(start_date) AS INTEGER) AS year, CAST(month(start_date) AS INTEGER) AS month,
       COUNT(*) AS starts
FROM plan_changes GROUP BY 1, 2
"""

DATE_ADD_SQL = """
SELECT customer_id, join_date, join_date + 6 AS promo_end,
       CAST(join_date + INTERVAL 1 MONTH AS DATE) AS renewal
FROM members
"""

DATE_DIFF_SQL = """
SELECT customer_id, start_date, end_date, CAST(end_date - start_date AS INTEGER) AS days
FROM node_allocations WHERE end_date < DATE '9999-12-31'
"""

MONTH_END_SQL = """
SELECT last_day(order_date) AS end_date, COUNT(*) AS purchases FROM purchases GROUP BY 1
"""

ARITHMETIC_SQL = """
WITH per AS (SELECT customer_id, SUM(txn_amount) AS total, COUNT(*) AS n
             FROM bank_txns WHERE txn_type = 'deposit' GROUP BY 1)
SELECT customer_id, total, n, -total AS negated, total * 2 - n + 1 AS mixed,
       total // n AS int_mean, total % n AS remainder, CAST(total AS DOUBLE) / n AS mean
FROM per
"""

CAST_COERCE_SQL = """
SELECT customer_id, CAST(plan_id AS DOUBLE) AS plan_code, CAST(start_date AS VARCHAR) AS start_text
FROM plan_changes WHERE start_date >= DATE '2023-01-01'
"""

COALESCE_DEFAULT_SQL = """
SELECT txn_type, SUM(COALESCE(txn_amount, 0)) AS amount,
       SUM(CASE WHEN txn_amount IS NULL THEN 1 ELSE 0 END) AS missing
FROM bank_txns GROUP BY 1
"""
