"""SQL statement of the table audit, used by the tests."""

AUDIT_TABLES_SQL = """
WITH a AS (SELECT ROW_NUMBER() OVER () AS id, * FROM node_allocations),
good AS (SELECT * FROM a WHERE end_date >= start_date),
failures AS (
  SELECT 'members' AS table_name, 'repeated_member' AS rule, (SELECT COUNT(*) FROM members) AS checked_rows,
         (SELECT COUNT(*) FROM members WHERE customer_id IN (SELECT customer_id FROM members GROUP BY 1 HAVING COUNT(*) > 1)) AS failed_rows
  UNION ALL SELECT 'members', 'no_join_date', (SELECT COUNT(*) FROM members), (SELECT COUNT(*) FROM members WHERE join_date IS NULL)
  UNION ALL SELECT 'purchases', 'unknown_product', (SELECT COUNT(*) FROM purchases),
         (SELECT COUNT(*) FROM purchases p WHERE NOT EXISTS (SELECT 1 FROM menu m WHERE m.product_id = p.product_id))
  UNION ALL SELECT 'purchases', 'no_price', (SELECT COUNT(*) FROM purchases),
         (SELECT COUNT(*) FROM purchases p WHERE product_id IN (SELECT product_id FROM menu WHERE price IS NULL))
  UNION ALL SELECT 'plan_changes', 'unknown_plan', (SELECT COUNT(*) FROM plan_changes),
         (SELECT COUNT(*) FROM plan_changes c WHERE NOT EXISTS (SELECT 1 FROM plans p WHERE p.plan_id = c.plan_id))
  UNION ALL SELECT 'node_allocations', 'unknown_region', (SELECT COUNT(*) FROM a),
         (SELECT COUNT(*) FROM a WHERE NOT EXISTS (SELECT 1 FROM regions r WHERE r.region_id = a.region_id))
  UNION ALL SELECT 'node_allocations', 'bad_interval', (SELECT COUNT(*) FROM a), (SELECT COUNT(*) FROM a) - (SELECT COUNT(*) FROM good)
  UNION ALL SELECT 'node_allocations', 'overlap', (SELECT COUNT(*) FROM a),
         (SELECT COUNT(DISTINCT x.id) FROM good x JOIN good y
          ON x.customer_id = y.customer_id AND x.id <> y.id AND x.start_date <= y.end_date AND y.start_date <= x.end_date)
  UNION ALL SELECT 'bank_txns', 'unknown_type', (SELECT COUNT(*) FROM bank_txns),
         (SELECT COUNT(*) FROM bank_txns WHERE COALESCE(txn_type, '') NOT IN ('deposit', 'purchase', 'withdrawal'))
  UNION ALL SELECT 'bank_txns', 'bad_amount', (SELECT COUNT(*) FROM bank_txns), (SELECT COUNT(*) FROM bank_txns WHERE COALESCE(txn_amount, -1) < 0))
SELECT * FROM failures
"""
