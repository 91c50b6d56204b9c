-- Days of 2024-01-01..2024-06-30 with no rows, per transaction table.
WITH days AS (SELECT CAST(d AS DATE) AS day FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-06-30', INTERVAL 1 DAY) t(d))
SELECT 'service_orders' AS table_name, day AS missing_date FROM days WHERE day NOT IN (SELECT order_date FROM service_orders WHERE order_date IS NOT NULL)
UNION ALL
SELECT 'service_order_items' AS table_name, day AS missing_date FROM days WHERE day NOT IN (SELECT order_date FROM service_order_items WHERE order_date IS NOT NULL)
UNION ALL
SELECT 'sales_orders' AS table_name, day AS missing_date FROM days WHERE day NOT IN (SELECT sale_date FROM sales_orders WHERE sale_date IS NOT NULL)
UNION ALL
SELECT 'warranty_claims' AS table_name, day AS missing_date FROM days WHERE day NOT IN (SELECT claim_date FROM warranty_claims WHERE claim_date IS NOT NULL)
