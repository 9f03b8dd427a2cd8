"""SQL statements of the marketing questions (DuckDB dialect), used by the tests."""

MEMBERSHIP_EFFECT_SQL = """
WITH joined AS (
  SELECT customer_id, MIN(join_date) AS j FROM members GROUP BY 1
  HAVING MIN(join_date) - 90 >= (SELECT MIN(order_date) FROM purchases)
     AND MIN(join_date) + 89 <= (SELECT MAX(order_date) FROM purchases)),
bought AS (
  SELECT j.customer_id, j.j, p.order_date, m.price, p.order_date < j.j AS early
  FROM joined j LEFT JOIN purchases p ON p.customer_id = j.customer_id AND p.order_date BETWEEN j.j - 90 AND j.j + 89
  LEFT JOIN menu m ON m.product_id = p.product_id)
SELECT CAST(date_trunc('month', j) AS DATE) AS join_month, COUNT(DISTINCT customer_id) AS members,
       COUNT(DISTINCT (customer_id, order_date)) FILTER (early) AS visits_before,
       COUNT(DISTINCT (customer_id, order_date)) FILTER (NOT early) AS visits_after,
       CAST(COALESCE(SUM(price) FILTER (early), 0) AS BIGINT) AS spent_before,
       CAST(COALESCE(SUM(price) FILTER (NOT early), 0) AS BIGINT) AS spent_after
FROM bought GROUP BY 1
"""
