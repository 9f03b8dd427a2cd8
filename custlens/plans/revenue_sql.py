"""SQL statements of the revenue questions (DuckDB dialect), used by the tests.
They look at every subscriber on every month end or day."""

RECURRING_REVENUE_MOVEMENTS_SQL = """
WITH span AS (SELECT date_trunc('month', MIN(start_date)) AS a, date_trunc('month', MAX(start_date)) AS b FROM plan_changes),
ends AS (SELECT last_day(UNNEST(generate_series(a, b, INTERVAL 1 MONTH))) AS end_date FROM span),
held AS (
  SELECT e.end_date, c.customer_id, arg_max(
    CASE WHEN p.plan_id IN (1, 2) THEN 12 * COALESCE(p.price, 0) WHEN p.plan_id = 3 THEN COALESCE(p.price, 0) ELSE 0 END,
    (c.start_date, c.plan_id)) AS now
  FROM ends e JOIN plan_changes c ON c.start_date <= e.end_date JOIN plans p ON p.plan_id = c.plan_id
  GROUP BY 1, 2),
steps AS (
  SELECT *, COALESCE(LAG(now) OVER w, 0) AS old,
         COALESCE(MAX(now) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS most
  FROM held WINDOW w AS (PARTITION BY customer_id ORDER BY end_date))
SELECT e.end_date, COALESCE(SUM(old), 0) AS opening,
       COALESCE(SUM(now) FILTER (old = 0 AND most = 0), 0) AS new_revenue,
       COALESCE(SUM(now) FILTER (old = 0 AND most > 0), 0) AS returned,
       COALESCE(SUM(now - old) FILTER (old > 0 AND now > old), 0) AS expanded,
       COALESCE(SUM(old - now) FILTER (now > 0 AND now < old), 0) AS contracted,
       COALESCE(SUM(old) FILTER (now = 0), 0) AS lost, COALESCE(SUM(now), 0) AS closing
FROM ends e LEFT JOIN steps s ON s.end_date = e.end_date GROUP BY 1
"""

SUBSCRIPTION_PAYMENTS_SQL = """
WITH days AS (
  SELECT customer_id, start_date, MAX(c.plan_id) AS plan_id FROM plan_changes c JOIN plans p ON p.plan_id = c.plan_id GROUP BY 1, 2),
starts AS (
  SELECT * FROM days QUALIFY plan_id IS DISTINCT FROM LAG(plan_id) OVER (PARTITION BY customer_id ORDER BY start_date)),
held AS (
  SELECT s.*, LEAD(start_date) OVER w AS until, LAG(s.plan_id) OVER w AS old_id, LAG(start_date) OVER w AS old_start
  FROM starts s WINDOW w AS (PARTITION BY customer_id ORDER BY start_date)),
due AS (
  SELECT h.*, n, CAST(start_date + to_months(CAST(n AS INT)) AS DATE) AS payment_date
  FROM held h, range(0, 60) r(n) WHERE plan_id IN (1, 2) OR (plan_id = 3 AND n % 12 = 0))
SELECT d.customer_id, d.payment_date, d.plan_id, p.plan_name,
       COALESCE(p.price, 0) - CASE
         WHEN n = 0 AND (old_id, d.plan_id) IN ((1, 2), (1, 3), (2, 3)) AND NOT EXISTS (
           SELECT 1 FROM range(0, 60) q(m) WHERE CAST(old_start + to_months(CAST(m AS INT)) AS DATE) = d.start_date)
         THEN COALESCE(o.price, 0) ELSE 0 END AS amount
FROM due d JOIN plans p ON p.plan_id = d.plan_id LEFT JOIN plans o ON o.plan_id = d.old_id
WHERE year(payment_date) = 2023 AND (until IS NULL OR payment_date < until)
"""
