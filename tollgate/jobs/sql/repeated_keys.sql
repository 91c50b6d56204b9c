-- Key values found on two or more rows.
SELECT 'vehicles' AS table_name, 'vehicle_id' AS key_column, vehicle_id AS key_value, count(*) AS rows FROM vehicles WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id HAVING count(*) > 1
UNION ALL
SELECT 'vehicles' AS table_name, 'vin' AS key_column, vin AS key_value, count(*) AS rows FROM vehicles WHERE vin IS NOT NULL GROUP BY vin HAVING count(*) > 1
UNION ALL
SELECT 'spare_parts' AS table_name, 'part_number' AS key_column, part_number AS key_value, count(*) AS rows FROM spare_parts WHERE part_number IS NOT NULL GROUP BY part_number HAVING count(*) > 1
UNION ALL
SELECT 'service_orders' AS table_name, 'order_id' AS key_column, order_id AS key_value, count(*) AS rows FROM service_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'service_order_items' AS table_name, 'item_id' AS key_column, item_id AS key_value, count(*) AS rows FROM service_order_items WHERE item_id IS NOT NULL GROUP BY item_id HAVING count(*) > 1
UNION ALL
SELECT 'sales_orders' AS table_name, 'sale_id' AS key_column, sale_id AS key_value, count(*) AS rows FROM sales_orders WHERE sale_id IS NOT NULL GROUP BY sale_id HAVING count(*) > 1
UNION ALL
SELECT 'warranty_claims' AS table_name, 'claim_id' AS key_column, claim_id AS key_value, count(*) AS rows FROM warranty_claims WHERE claim_id IS NOT NULL GROUP BY claim_id HAVING count(*) > 1
