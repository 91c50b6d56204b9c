-- Rows, distinct keys, extra rows and exact repeats per business date.
SELECT 'service_orders' AS table_name, a.business_date, a.rows, a.distinct_keys, a.rows - a.distinct_keys AS extra_rows,
       a.rows - b.distinct_rows AS exact_repeats
FROM (SELECT order_date AS business_date, count(*) AS rows, count(DISTINCT order_id) AS distinct_keys FROM service_orders GROUP BY order_date) a
JOIN (SELECT order_date AS business_date, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM service_orders) GROUP BY order_date) b
  ON a.business_date IS NOT DISTINCT FROM b.business_date
UNION ALL
SELECT 'service_order_items' AS table_name, a.business_date, a.rows, a.distinct_keys, a.rows - a.distinct_keys AS extra_rows,
       a.rows - b.distinct_rows AS exact_repeats
FROM (SELECT order_date AS business_date, count(*) AS rows, count(DISTINCT item_id) AS distinct_keys FROM service_order_items GROUP BY order_date) a
JOIN (SELECT order_date AS business_date, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM service_order_items) GROUP BY order_date) b
  ON a.business_date IS NOT DISTINCT FROM b.business_date
UNION ALL
SELECT 'sales_orders' AS table_name, a.business_date, a.rows, a.distinct_keys, a.rows - a.distinct_keys AS extra_rows,
       a.rows - b.distinct_rows AS exact_repeats
FROM (SELECT sale_date AS business_date, count(*) AS rows, count(DISTINCT sale_id) AS distinct_keys FROM sales_orders GROUP BY sale_date) a
JOIN (SELECT sale_date AS business_date, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM sales_orders) GROUP BY sale_date) b
  ON a.business_date IS NOT DISTINCT FROM b.business_date
UNION ALL
SELECT 'warranty_claims' AS table_name, a.business_date, a.rows, a.distinct_keys, a.rows - a.distinct_keys AS extra_rows,
       a.rows - b.distinct_rows AS exact_repeats
FROM (SELECT claim_date AS business_date, count(*) AS rows, count(DISTINCT claim_id) AS distinct_keys FROM warranty_claims GROUP BY claim_date) a
JOIN (SELECT claim_date AS business_date, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM warranty_claims) GROUP BY claim_date) b
  ON a.business_date IS NOT DISTINCT FROM b.business_date
