"""Independent SQL statements of the node allocation questions (DuckDB
dialect) over ``node_allocations``, ``regions`` and ``bank_txns``, used by
the tests. The occupancy date is 2023-06-30."""

UNIQUE_NODES_SQL = """
SELECT CAST(COUNT(DISTINCT node_id) AS BIGINT) AS node_unq_cnt FROM node_allocations
"""

_PER_REGION = """
SELECT r.region_id, r.region_name, CAST({agg} AS BIGINT) AS {name}
FROM node_allocations a JOIN regions r ON a.region_id = r.region_id
GROUP BY r.region_id, r.region_name
"""
NODES_PER_REGION_SQL = _PER_REGION.format(agg="COUNT(a.node_id)", name="node_count")
DISTINCT_NODES_PER_REGION_SQL = _PER_REGION.format(agg="COUNT(DISTINCT a.node_id)",
                                                   name="node_count")
CUSTOMERS_PER_REGION_SQL = _PER_REGION.format(agg="COUNT(a.customer_id)", name="customer_count")
DISTINCT_CUSTOMERS_PER_REGION_SQL = _PER_REGION.format(agg="COUNT(DISTINCT a.customer_id)",
                                                       name="customer_count")

_FIRST_MOVES = """
SELECT customer_id, region_id,
       LEAD(first_date) OVER (PARTITION BY customer_id
                              ORDER BY first_date, region_id, node_id) - first_date AS moving_days
FROM (SELECT customer_id, region_id, node_id, MIN(start_date) AS first_date
      FROM node_allocations GROUP BY 1, 2, 3) g
"""

_STAY_MOVES = """
WITH o AS (
  SELECT customer_id, region_id, node_id, start_date,
         LAG(region_id) OVER w AS pr, LAG(node_id) OVER w AS pn,
         ROW_NUMBER() OVER w AS rn
  FROM node_allocations
  WINDOW w AS (PARTITION BY customer_id ORDER BY start_date, region_id, node_id)),
s AS (SELECT * FROM o
      WHERE rn = 1 OR pr IS DISTINCT FROM region_id OR pn IS DISTINCT FROM node_id)
SELECT customer_id, region_id,
       LEAD(start_date) OVER (PARTITION BY customer_id ORDER BY rn) - start_date AS moving_days
FROM s
"""

AVG_REALLOCATION_DAYS_SQL = f"""
SELECT AVG(CAST(moving_days AS DOUBLE)) AS avg_moving_days FROM ({_FIRST_MOVES}) m
"""
AVG_REALLOCATION_DAYS_BY_STAY_SQL = f"""
SELECT AVG(CAST(moving_days AS DOUBLE)) AS avg_moving_days FROM ({_STAY_MOVES}) m
"""

_PERCENTILES = """
SELECT r.region_id, r.region_name,
       CAST(quantile_cont(moving_days, 0.5) AS DOUBLE) AS median,
       CAST(quantile_cont(moving_days, 0.8) AS DOUBLE) AS pct_80,
       CAST(quantile_cont(moving_days, 0.95) AS DOUBLE) AS pct_95
FROM ({moves}) m JOIN regions r ON m.region_id = r.region_id
WHERE moving_days IS NOT NULL
GROUP BY r.region_id, r.region_name
"""
REALLOCATION_PERCENTILES_SQL = _PERCENTILES.format(moves=_FIRST_MOVES)
REALLOCATION_PERCENTILES_BY_STAY_SQL = _PERCENTILES.format(moves=_STAY_MOVES)

NODE_OCCUPANCY_AS_OF_SQL = """
SELECT region_id, node_id, CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customers
FROM node_allocations
WHERE start_date <= DATE '2023-06-30' AND end_date >= DATE '2023-06-30'
GROUP BY 1, 2
"""

CUSTOMER_NODE_HISTORY_SQL = """
WITH o AS (
  SELECT *, LAG(region_id) OVER w AS pr, LAG(node_id) OVER w AS pn,
         ROW_NUMBER() OVER w AS rn
  FROM node_allocations
  WINDOW w AS (PARTITION BY customer_id ORDER BY start_date, region_id, node_id)),
t AS (
  SELECT *, SUM(CASE WHEN rn = 1 OR pr IS DISTINCT FROM region_id
                          OR pn IS DISTINCT FROM node_id THEN 1 ELSE 0 END)
              OVER (PARTITION BY customer_id ORDER BY rn) AS stay_no
  FROM o)
SELECT customer_id, CAST(stay_no AS INTEGER) AS stay_no, ANY_VALUE(region_id) AS region_id,
       ANY_VALUE(node_id) AS node_id, MIN(start_date) AS stay_start,
       FIRST(end_date ORDER BY rn DESC) AS stay_end,
       CAST(COUNT(*) AS BIGINT) AS allocations
FROM t GROUP BY customer_id, stay_no
"""

REGION_ACTIVITY_BY_MONTH_SQL = """
WITH d AS (SELECT DISTINCT customer_id, txn_date FROM bank_txns),
p AS (
  SELECT d.customer_id, d.txn_date, a.region_id,
         ROW_NUMBER() OVER (PARTITION BY d.customer_id, d.txn_date
                            ORDER BY a.start_date DESC, a.region_id ASC) AS rn
  FROM d JOIN node_allocations a
    ON a.customer_id = d.customer_id AND a.start_date <= d.txn_date AND d.txn_date <= a.end_date)
SELECT p.region_id, CAST(date_trunc('month', t.txn_date) AS DATE) AS month, r.region_name,
       CAST(COUNT(*) AS BIGINT) AS txn_count,
       CAST(COALESCE(SUM(CASE WHEN t.txn_type = 'deposit' THEN t.txn_amount END), 0) AS BIGINT)
         AS deposit_total,
       CAST(COALESCE(SUM(CASE WHEN t.txn_type IN ('withdrawal', 'purchase') THEN t.txn_amount END), 0)
         AS BIGINT) AS debit_total
FROM bank_txns t
LEFT JOIN (SELECT * FROM p WHERE rn = 1) p
  ON t.customer_id = p.customer_id AND t.txn_date = p.txn_date
LEFT JOIN regions r ON p.region_id = r.region_id
GROUP BY 1, 2, 3
"""

NODE_LOAD_BY_MONTH_SQL = """
WITH b AS (SELECT MIN(start_date) AS lo, MAX(start_date) AS hi FROM node_allocations),
months AS (
  SELECT last_day(CAST(UNNEST(generate_series(CAST(date_trunc('month', lo) AS TIMESTAMP),
                                              CAST(date_trunc('month', hi) AS TIMESTAMP),
                                              INTERVAL 1 MONTH)) AS DATE)) AS end_date
  FROM b)
SELECT m.end_date, a.region_id, r.region_name, a.node_id,
       CAST(COUNT(*) AS BIGINT) AS allocations,
       CAST(COUNT(DISTINCT a.customer_id) AS BIGINT) AS customers
FROM months m
JOIN node_allocations a ON a.start_date <= m.end_date AND m.end_date <= a.end_date
LEFT JOIN regions r ON r.region_id = a.region_id
GROUP BY 1, 2, 3, 4
"""
