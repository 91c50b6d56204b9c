-- References with no parent row.
SELECT 'service_orders' AS child_table, 'vehicle_id' AS child_column, c.vehicle_id AS value, count(*) AS rows FROM service_orders c WHERE c.vehicle_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM vehicles p WHERE p.vehicle_id = c.vehicle_id) GROUP BY c.vehicle_id
UNION ALL
SELECT 'sales_orders' AS child_table, 'vehicle_id' AS child_column, c.vehicle_id AS value, count(*) AS rows FROM sales_orders c WHERE c.vehicle_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM vehicles p WHERE p.vehicle_id = c.vehicle_id) GROUP BY c.vehicle_id
UNION ALL
SELECT 'warranty_claims' AS child_table, 'vehicle_id' AS child_column, c.vehicle_id AS value, count(*) AS rows FROM warranty_claims c WHERE c.vehicle_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM vehicles p WHERE p.vehicle_id = c.vehicle_id) GROUP BY c.vehicle_id
UNION ALL
SELECT 'service_order_items' AS child_table, 'order_id' AS child_column, c.order_id AS value, count(*) AS rows FROM service_order_items c WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM service_orders p WHERE p.order_id = c.order_id) GROUP BY c.order_id
UNION ALL
SELECT 'service_order_items' AS child_table, 'part_number' AS child_column, c.part_number AS value, count(*) AS rows FROM service_order_items c WHERE c.part_number IS NOT NULL AND c.part_number <> 'LBR-001' AND NOT EXISTS (SELECT 1 FROM spare_parts p WHERE p.part_number = c.part_number) GROUP BY c.part_number
