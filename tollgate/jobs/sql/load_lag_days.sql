-- Rows per (table, days between business date and UTC load date).
SELECT 'service_orders' AS table_name, CAST(datediff('day', order_date, CAST(timezone('UTC', ingested_at) AS DATE)) AS INTEGER) AS lag_days, count(*) AS rows FROM service_orders WHERE order_date IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'service_order_items' AS table_name, CAST(datediff('day', order_date, CAST(timezone('UTC', ingested_at) AS DATE)) AS INTEGER) AS lag_days, count(*) AS rows FROM service_order_items WHERE order_date IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'sales_orders' AS table_name, CAST(datediff('day', sale_date, CAST(timezone('UTC', ingested_at) AS DATE)) AS INTEGER) AS lag_days, count(*) AS rows FROM sales_orders WHERE sale_date IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'warranty_claims' AS table_name, CAST(datediff('day', claim_date, CAST(timezone('UTC', ingested_at) AS DATE)) AS INTEGER) AS lag_days, count(*) AS rows FROM warranty_claims WHERE claim_date IS NOT NULL GROUP BY 2
