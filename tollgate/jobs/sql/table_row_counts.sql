-- Rows of each stored table and of the landed calls.
SELECT 'vehicles' AS table_name, count(*) AS rows FROM vehicles
UNION ALL
SELECT 'spare_parts' AS table_name, count(*) AS rows FROM spare_parts
UNION ALL
SELECT 'service_orders' AS table_name, count(*) AS rows FROM service_orders
UNION ALL
SELECT 'service_order_items' AS table_name, count(*) AS rows FROM service_order_items
UNION ALL
SELECT 'sales_orders' AS table_name, count(*) AS rows FROM sales_orders
UNION ALL
SELECT 'warranty_claims' AS table_name, count(*) AS rows FROM warranty_claims
UNION ALL
SELECT 'api_calls' AS table_name, count(*) AS rows FROM api_calls
