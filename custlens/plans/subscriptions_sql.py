"""Independent SQL statements of the subscription questions.

Plain relational SQL over ``plan_changes`` and ``plans`` (DuckDB dialect),
used by the tests. Parameters are those of the delivered tables: years 2022
and 2023, snapshot date 2023-12-31.
"""

_TOTAL = "(SELECT COUNT(DISTINCT customer_id) FROM plan_changes)"

CUSTOMER_JOURNEY_SQL = """
SELECT s.customer_id, s.plan_id, s.start_date, p.plan_name, p.price
FROM plan_changes s JOIN plans p ON s.plan_id = p.plan_id
WHERE s.customer_id IN (200000000001, 200000000002, 200000000011, 200000000013,
                        200000000015, 200000000016, 200000000018, 200000000019)
"""

TOTAL_CUSTOMERS_SQL = """
SELECT CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS total_customers FROM plan_changes
"""

TRIAL_STARTS_BY_MONTH_SQL = """
SELECT CAST(month(start_date) AS INTEGER) AS month, CAST(COUNT(*) AS BIGINT) AS customer_count
FROM plan_changes WHERE plan_id = 0 GROUP BY 1
"""

TRIAL_STARTS_BY_MONTH_START_SQL = """
SELECT CAST(date_trunc('month', start_date) AS DATE) AS month,
       CAST(COUNT(*) AS BIGINT) AS customer_count
FROM plan_changes WHERE plan_id = 0 GROUP BY 1
"""

PLAN_STARTS_AFTER_YEAR_SQL = """
SELECT CAST(year(s.start_date) AS INTEGER) AS year, p.plan_name,
       CAST(COUNT(*) AS BIGINT) AS customer_count
FROM plan_changes s JOIN plans p ON s.plan_id = p.plan_id
WHERE year(s.start_date) > 2022
GROUP BY 1, 2
"""

CHURN_RATE_SQL = """
SELECT CAST(SUM(CASE WHEN plan_id = 4 THEN 1 END) AS BIGINT) AS churn_count,
       CAST(100.0 * SUM(CASE WHEN plan_id = 4 THEN 1 END) AS DOUBLE)
         / COUNT(DISTINCT customer_id) AS churn_pct
FROM plan_changes
"""

CHURN_RATE_ROUNDED_SQL = """
WITH c AS (SELECT SUM(CASE WHEN plan_id = 4 THEN 1 END) AS n,
                  COUNT(DISTINCT customer_id) AS d FROM plan_changes)
SELECT CAST(n AS BIGINT) AS churn_count,
       CAST((2000 * n + d) // (2 * d) AS DOUBLE) / 10 AS churn_pct
FROM c
"""

_NEXT_PLAN = """
SELECT s.customer_id, s.plan_id, s.start_date, p.plan_name,
       LEAD(p.plan_name) OVER (PARTITION BY s.customer_id ORDER BY {order}) AS next_plan,
       LEAD(s.start_date) OVER (PARTITION BY s.customer_id ORDER BY {order}) AS next_date
FROM plan_changes s JOIN plans p ON s.plan_id = p.plan_id
"""
_BY_ID = _NEXT_PLAN.format(order="s.plan_id, s.start_date")
_BY_DATE = _NEXT_PLAN.format(order="s.start_date, s.plan_id")

CHURN_AFTER_TRIAL_SQL = f"""
WITH r AS ({_BY_ID}),
c AS (SELECT COUNT(*) AS n FROM r WHERE plan_name = 'trial' AND next_plan = 'churn')
SELECT CAST(n AS BIGINT) AS churn_after_trial,
       CAST(100 * n // {_TOTAL} AS BIGINT) AS churn_after_trial_pct FROM c
"""

CHURN_AFTER_TRIAL_ROUNDED_SQL = f"""
WITH r AS ({_BY_ID}),
c AS (SELECT COUNT(*) AS n FROM r WHERE plan_name = 'trial' AND next_plan = 'churn')
SELECT CAST(n AS BIGINT) AS churn_after_trial,
       CAST((200 * n + {_TOTAL}) // (2 * {_TOTAL}) AS BIGINT) AS churn_after_trial_pct FROM c
"""

_PLAN_AFTER_TRIAL = """
WITH r AS ({rows})
SELECT next_plan, CAST(COUNT(*) AS BIGINT) AS customer_count,
       CAST(100.0 * COUNT(*) AS DOUBLE) / {total} AS customer_pct
FROM r WHERE plan_name = 'trial' AND next_plan IS NOT NULL
GROUP BY next_plan
"""
PLAN_AFTER_TRIAL_SQL = _PLAN_AFTER_TRIAL.format(rows=_BY_ID, total=_TOTAL)
PLAN_AFTER_TRIAL_BY_DATE_SQL = _PLAN_AFTER_TRIAL.format(rows=_BY_DATE, total=_TOTAL)

_SNAPSHOT = """
WITH r AS ({rows})
SELECT plan_id, plan_name, CAST(COUNT(*) AS BIGINT) AS customers,
       CAST(100.0 * COUNT(*) AS DOUBLE) / {total} AS customer_pct
FROM r
WHERE start_date {cmp} DATE '2023-12-31'
  AND (next_date IS NULL OR next_date > DATE '2023-12-31')
GROUP BY plan_id, plan_name
"""
PLAN_SNAPSHOT_SQL = _SNAPSHOT.format(rows=_BY_DATE, total=_TOTAL, cmp="<")
PLAN_SNAPSHOT_INCLUSIVE_SQL = _SNAPSHOT.format(rows=_BY_DATE, total=_TOTAL, cmp="<=")

ANNUAL_UPGRADES_SQL = """
SELECT CAST(COUNT(DISTINCT s.customer_id) AS BIGINT) AS customer_count
FROM plan_changes s JOIN plans p ON s.plan_id = p.plan_id
WHERE p.plan_name = 'pro annual' AND year(s.start_date) = 2023
"""

_GAPS = """
SELECT CAST(a.start_date - t.start_date AS BIGINT) AS gap
FROM (SELECT s.customer_id, s.start_date FROM plan_changes s JOIN plans p
      ON s.plan_id = p.plan_id WHERE p.plan_name = 'trial') t
JOIN (SELECT s.customer_id, s.start_date FROM plan_changes s JOIN plans p
      ON s.plan_id = p.plan_id WHERE p.plan_name = 'pro annual') a
  ON t.customer_id = a.customer_id
"""

AVG_DAYS_TO_ANNUAL_SQL = f"""
SELECT AVG(CAST(gap AS DOUBLE)) AS avg_days_to_annual FROM ({_GAPS}) g
"""

_HISTOGRAM = f"""
WITH g AS ({_GAPS}),
b AS (SELECT CAST(CASE WHEN k = 0 THEN 0 ELSE k * 30 + 1 END AS INTEGER) AS lo,
             CAST((k + 1) * 30 AS INTEGER) AS hi
      FROM (SELECT range AS k FROM range(12)) r)
SELECT b.lo AS start_period, b.hi AS end_period,
       CAST(CASE WHEN COUNT(g.gap) = 0 THEN {{empty}} ELSE COUNT(g.gap) END AS BIGINT)
         AS customer_count
FROM b LEFT JOIN g ON g.gap BETWEEN b.lo AND b.hi
GROUP BY b.lo, b.hi
"""
DAYS_TO_ANNUAL_HISTOGRAM_SQL = _HISTOGRAM.format(empty=1)
DAYS_TO_ANNUAL_HISTOGRAM_ZERO_FILLED_SQL = _HISTOGRAM.format(empty=0)

PLAN_DOWNGRADES_SQL = f"""
WITH r AS ({_BY_ID})
SELECT CAST(COUNT(*) AS BIGINT) AS pro_to_basic_monthly FROM r
WHERE plan_name = 'pro monthly' AND next_plan = 'basic monthly' AND year(start_date) = 2023
"""

PLAN_DOWNGRADES_BY_DATE_SQL = f"""
WITH r AS ({_BY_DATE})
SELECT CAST(COUNT(*) AS BIGINT) AS pro_to_basic_monthly FROM r
WHERE plan_name = 'pro monthly' AND next_plan = 'basic monthly' AND year(next_date) = 2023
"""

PLAN_TRANSITION_MATRIX_SQL = """
WITH r AS (
  SELECT s.customer_id, s.plan_id,
         LEAD(s.plan_id) OVER (PARTITION BY s.customer_id ORDER BY s.start_date, s.plan_id) AS nxt
  FROM plan_changes s JOIN plans p ON s.plan_id = p.plan_id)
SELECT plan_id AS from_plan_id, nxt AS to_plan_id, CAST(COUNT(*) AS BIGINT) AS moves,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customers
FROM r WHERE nxt IS NOT NULL GROUP BY 1, 2
"""

MONTHLY_PLAN_MIX_SQL = f"""
WITH r AS ({_BY_DATE}),
months AS (
  SELECT CAST(last_day(m) AS DATE) AS d
  FROM generate_series(
         CAST(date_trunc('month', (SELECT MIN(start_date) FROM plan_changes)) AS TIMESTAMP),
         CAST((SELECT MAX(start_date) FROM plan_changes) AS TIMESTAMP),
         INTERVAL 1 MONTH) t(m))
SELECT months.d AS end_date, r.plan_id, r.plan_name, CAST(COUNT(*) AS BIGINT) AS customers
FROM months JOIN r ON r.start_date <= months.d AND (r.next_date IS NULL OR r.next_date > months.d)
GROUP BY 1, 2, 3
"""

SUBSCRIBER_LIFECYCLE_SQL = """
WITH k AS (
  SELECT s.*, p.plan_id IS NOT NULL AS known
  FROM plan_changes s LEFT JOIN plans p ON s.plan_id = p.plan_id),
latest AS (
  SELECT customer_id, plan_id FROM (
    SELECT customer_id, plan_id, ROW_NUMBER() OVER (
      PARTITION BY customer_id ORDER BY start_date DESC, plan_id DESC) AS rn
    FROM k WHERE known) x WHERE rn = 1)
SELECT k.customer_id,
       MIN(CASE WHEN known AND k.plan_id = 0 THEN start_date END) AS trial_date,
       MIN(CASE WHEN known AND k.plan_id IN (1, 2, 3) THEN start_date END) AS first_paid_date,
       MIN(CASE WHEN known AND k.plan_id = 4 THEN start_date END) AS first_churn_date,
       ANY_VALUE(l.plan_id) AS latest_plan_id,
       CAST(COUNT(*) AS BIGINT) AS change_count
FROM k LEFT JOIN latest l ON k.customer_id = l.customer_id
GROUP BY k.customer_id
"""

TRIAL_CONVERSION_COHORTS_SQL = """
WITH c AS (
  SELECT customer_id,
         MIN(CASE WHEN plan_id = 0 THEN start_date END) AS t,
         MAX(CASE WHEN plan_id IN (1, 2, 3) THEN start_date END) AS paid,
         MAX(CASE WHEN plan_id = 4 THEN start_date END) AS churn
  FROM plan_changes GROUP BY customer_id)
SELECT CAST(date_trunc('month', t) AS DATE) AS cohort_month,
       CAST(COUNT(*) AS BIGINT) AS trial_customers,
       CAST(COUNT(*) FILTER (WHERE paid >= t) AS BIGINT) AS converted_customers,
       CAST(COUNT(*) FILTER (WHERE churn >= t) AS BIGINT) AS churned_customers
FROM c WHERE t IS NOT NULL GROUP BY 1
"""

CUSTOMER_RETENTION_BY_COHORT_SQL = """
WITH known AS (
  SELECT DISTINCT c.customer_id, c.plan_id, c.start_date
  FROM plan_changes c JOIN plans p ON c.plan_id = p.plan_id),
ordered AS (
  SELECT *, LEAD(start_date) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id)
              AS next_start
  FROM known),
trials AS (
  SELECT customer_id, MIN(start_date) AS trial_date FROM known WHERE plan_id = 0
  GROUP BY customer_id),
checks AS (
  SELECT customer_id, trial_date, UNNEST([1, 3, 6, 12]) AS months_after FROM trials),
dated AS (
  SELECT customer_id, CAST(date_trunc('month', trial_date) AS DATE) AS cohort_month,
         months_after, CAST(trial_date + months_after * INTERVAL 1 MONTH AS DATE) AS check_date
  FROM checks),
cur AS (
  SELECT d.*, o.plan_id AS current_plan_id
  FROM dated d LEFT JOIN ordered o
    ON o.customer_id = d.customer_id AND o.start_date <= d.check_date
   AND (o.next_start IS NULL OR o.next_start > d.check_date)),
agg AS (
  SELECT cohort_month, months_after, COUNT(*) AS trial_customers,
         COUNT(*) FILTER (WHERE check_date <= (SELECT MAX(start_date) FROM plan_changes))
           AS observed_customers,
         COUNT(*) FILTER (WHERE check_date <= (SELECT MAX(start_date) FROM plan_changes)
                            AND current_plan_id IN (1, 2, 3)) AS paid_customers
  FROM cur GROUP BY 1, 2)
SELECT cohort_month, CAST(months_after AS INTEGER) AS months_after,
       CAST(trial_customers AS BIGINT) AS trial_customers,
       CAST(observed_customers AS BIGINT) AS observed_customers,
       CAST(paid_customers AS BIGINT) AS paid_customers,
       100.0 * paid_customers / NULLIF(observed_customers, 0) AS retention_pct
FROM agg
"""
