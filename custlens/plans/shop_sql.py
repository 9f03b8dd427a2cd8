"""SQL statements of the online shop questions (DuckDB dialect), used by the tests."""

FUNNEL_FALLOUT_SQL = """
WITH e AS (SELECT DISTINCT CAST(ts AS DATE) AS day, user_id, event_type AS kind, ts FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL),
v AS (SELECT * FROM e WHERE kind = 'view'),
c AS (SELECT * FROM e WHERE kind = 'click' AND EXISTS (SELECT 1 FROM v WHERE v.day = e.day AND v.user_id = e.user_id AND v.ts < e.ts)),
b AS (SELECT * FROM e WHERE kind = 'purchase' AND EXISTS (SELECT 1 FROM c WHERE c.day = e.day AND c.user_id = e.user_id AND c.ts < e.ts)),
steps AS (SELECT 1 AS step_no, * FROM v UNION ALL SELECT 2, * FROM c UNION ALL SELECT 3, * FROM b),
counts AS (
  SELECT d.day, n.step_no, n.step, COUNT(DISTINCT s.user_id) AS users
  FROM (SELECT DISTINCT day FROM v) d CROSS JOIN (VALUES (1, 'view'), (2, 'click'), (3, 'purchase')) n(step_no, step)
  LEFT JOIN steps s ON s.day = d.day AND s.step_no = n.step_no GROUP BY 1, 2, 3)
SELECT *, 100.0 * (LAG(users) OVER w - users) / NULLIF(LAG(users) OVER w, 0) AS fallout_pct
FROM counts WINDOW w AS (PARTITION BY day ORDER BY step_no)
"""

SALES_CHANGE_IMPACT_SQL = """
WITH sales AS (
  SELECT o_totalprice AS price, o_orderdate >= DATE '1998-06-01' AS late, r_name, c_mktsegment
  FROM orders LEFT JOIN customer ON c_custkey = o_custkey
  LEFT JOIN (SELECT DISTINCT n_nationkey, n_regionkey FROM nation) ON n_nationkey = c_nationkey
  LEFT JOIN (SELECT DISTINCT r_regionkey, r_name FROM region) ON r_regionkey = n_regionkey
  WHERE o_totalprice IS NOT NULL AND o_orderdate >= DATE '1998-06-01' - 84 AND o_orderdate < DATE '1998-06-01' + 84),
areas AS (
  SELECT 'all' AS area_type, 'all' AS area, * FROM sales UNION ALL SELECT 'region', r_name, * FROM sales
  UNION ALL SELECT 'segment', c_mktsegment, * FROM sales),
totals AS (
  SELECT area_type, area, COALESCE(SUM(price) FILTER (NOT late), 0) AS a, COALESCE(SUM(price) FILTER (late), 0) AS b FROM areas GROUP BY 1, 2)
SELECT area_type, area, a AS sales_before, b AS sales_after, b - a AS change, 100 * (b - a) / NULLIF(a, 0) AS change_pct FROM totals
"""

MERCHANDISING_REPORT_SQL = """
WITH sales AS (
  SELECT CAST(DATE_TRUNC('month', o_orderdate) AS DATE) AS month, p_type AS category, p_brand AS brand, l_orderkey,
         COALESCE(l_quantity, 0) AS units, COALESCE(l_extendedprice, 0) AS gross, COALESCE(l_extendedprice * l_discount, 0) AS discount
  FROM lineitem LEFT JOIN orders ON o_orderkey = l_orderkey LEFT JOIN part ON p_partkey = l_partkey),
levels AS (
  SELECT month, 'all' AS level, NULL AS category, NULL AS brand, l_orderkey, units, gross, discount FROM sales
  UNION ALL SELECT month, 'category', category, NULL, l_orderkey, units, gross, discount FROM sales
  UNION ALL SELECT month, 'brand', category, brand, l_orderkey, units, gross, discount FROM sales),
totals AS (
  SELECT month, level, category, brand, COUNT(DISTINCT l_orderkey) AS orders, SUM(units) AS units, SUM(gross) AS gross_sales,
         SUM(discount) AS discounts, SUM(gross) - SUM(discount) AS net_sales
  FROM levels GROUP BY ALL)
SELECT t.*, 100 * t.net_sales / NULLIF(a.net_sales, 0) AS share_pct
FROM totals t JOIN totals a ON a.level = 'all' AND a.month IS NOT DISTINCT FROM t.month
"""

SEGMENT_INTERESTS_SQL = """
WITH counts AS (
  SELECT CAST(DATE_TRUNC('month', o_orderdate) AS DATE) AS month, c_mktsegment AS segment, p_brand AS brand, COUNT(DISTINCT c_custkey) AS customers
  FROM lineitem JOIN orders ON o_orderkey = l_orderkey JOIN customer ON c_custkey = o_custkey JOIN part ON p_partkey = l_partkey
  WHERE o_orderdate IS NOT NULL AND p_brand IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, 100.0 * customers / (SELECT COUNT(DISTINCT c_custkey) FROM customer WHERE c_mktsegment IS NOT DISTINCT FROM segment) AS composition_pct,
       DENSE_RANK() OVER (PARTITION BY month, segment ORDER BY customers DESC) AS interest_rank
FROM counts
"""
