-- Child rows with a parent, and those whose copied value matches no parent row.
SELECT 'service_orders' AS child_table, 'brand' AS child_column, count(*) AS rows_compared, count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM vehicles p WHERE p.vehicle_id = c.vehicle_id AND p.brand IS NOT DISTINCT FROM c.brand)) AS mismatches FROM service_orders c WHERE EXISTS (SELECT 1 FROM vehicles p WHERE p.vehicle_id = c.vehicle_id)
UNION ALL
SELECT 'service_orders' AS child_table, 'model' AS child_column, count(*) AS rows_compared, count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM vehicles p WHERE p.vehicle_id = c.vehicle_id AND p.model IS NOT DISTINCT FROM c.model)) AS mismatches FROM service_orders c WHERE EXISTS (SELECT 1 FROM vehicles p WHERE p.vehicle_id = c.vehicle_id)
UNION ALL
SELECT 'service_orders' AS child_table, 'model_year' AS child_column, count(*) AS rows_compared, count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM vehicles p WHERE p.vehicle_id = c.vehicle_id AND p.year IS NOT DISTINCT FROM c.model_year)) AS mismatches FROM service_orders c WHERE EXISTS (SELECT 1 FROM vehicles p WHERE p.vehicle_id = c.vehicle_id)
UNION ALL
SELECT 'sales_orders' AS child_table, 'brand' AS child_column, count(*) AS rows_compared, count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM vehicles p WHERE p.vehicle_id = c.vehicle_id AND p.brand IS NOT DISTINCT FROM c.brand)) AS mismatches FROM sales_orders c WHERE EXISTS (SELECT 1 FROM vehicles p WHERE p.vehicle_id = c.vehicle_id)
UNION ALL
SELECT 'sales_orders' AS child_table, 'model' AS child_column, count(*) AS rows_compared, count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM vehicles p WHERE p.vehicle_id = c.vehicle_id AND p.model IS NOT DISTINCT FROM c.model)) AS mismatches FROM sales_orders c WHERE EXISTS (SELECT 1 FROM vehicles p WHERE p.vehicle_id = c.vehicle_id)
UNION ALL
SELECT 'sales_orders' AS child_table, 'model_year' AS child_column, count(*) AS rows_compared, count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM vehicles p WHERE p.vehicle_id = c.vehicle_id AND p.year IS NOT DISTINCT FROM c.model_year)) AS mismatches FROM sales_orders c WHERE EXISTS (SELECT 1 FROM vehicles p WHERE p.vehicle_id = c.vehicle_id)
UNION ALL
SELECT 'warranty_claims' AS child_table, 'brand' AS child_column, count(*) AS rows_compared, count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM vehicles p WHERE p.vehicle_id = c.vehicle_id AND p.brand IS NOT DISTINCT FROM c.brand)) AS mismatches FROM warranty_claims c WHERE EXISTS (SELECT 1 FROM vehicles p WHERE p.vehicle_id = c.vehicle_id)
UNION ALL
SELECT 'warranty_claims' AS child_table, 'model' AS child_column, count(*) AS rows_compared, count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM vehicles p WHERE p.vehicle_id = c.vehicle_id AND p.model IS NOT DISTINCT FROM c.model)) AS mismatches FROM warranty_claims c WHERE EXISTS (SELECT 1 FROM vehicles p WHERE p.vehicle_id = c.vehicle_id)
UNION ALL
SELECT 'warranty_claims' AS child_table, 'model_year' AS child_column, count(*) AS rows_compared, count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM vehicles p WHERE p.vehicle_id = c.vehicle_id AND p.year IS NOT DISTINCT FROM c.model_year)) AS mismatches FROM warranty_claims c WHERE EXISTS (SELECT 1 FROM vehicles p WHERE p.vehicle_id = c.vehicle_id)
UNION ALL
SELECT 'warranty_claims' AS child_table, 'purchase_date' AS child_column, count(*) AS rows_compared, count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM vehicles p WHERE p.vehicle_id = c.vehicle_id AND p.purchase_date IS NOT DISTINCT FROM c.purchase_date)) AS mismatches FROM warranty_claims c WHERE EXISTS (SELECT 1 FROM vehicles p WHERE p.vehicle_id = c.vehicle_id)
UNION ALL
SELECT 'service_order_items' AS child_table, 'order_date' AS child_column, count(*) AS rows_compared, count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM service_orders p WHERE p.order_id = c.order_id AND p.order_date IS NOT DISTINCT FROM c.order_date)) AS mismatches FROM service_order_items c WHERE EXISTS (SELECT 1 FROM service_orders p WHERE p.order_id = c.order_id)
