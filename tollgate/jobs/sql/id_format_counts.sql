-- Non-null identifiers checked, and those off their documented format.
SELECT 'vehicles' AS table_name, 'vehicle_id' AS column_name, count(vehicle_id) AS rows_checked, count(*) FILTER (WHERE vehicle_id IS NOT NULL AND NOT regexp_full_match(vehicle_id, '^VH-[A-Z0-9]+-[A-Z0-9]+-[0-9]{4}-[0-9]+$')) AS violations FROM vehicles
UNION ALL
SELECT 'vehicles' AS table_name, 'vin' AS column_name, count(vin) AS rows_checked, count(*) FILTER (WHERE vin IS NOT NULL AND NOT regexp_full_match(vin, '^[0-9A-HJ-NPR-Z]{17}$')) AS violations FROM vehicles
UNION ALL
SELECT 'vehicles' AS table_name, 'plate_number' AS column_name, count(plate_number) AS rows_checked, count(*) FILTER (WHERE plate_number IS NOT NULL AND NOT regexp_full_match(plate_number, '^[A-Z]{1,2} [0-9]{4} [A-Z]{3}$')) AS violations FROM vehicles
UNION ALL
SELECT 'spare_parts' AS table_name, 'part_number' AS column_name, count(part_number) AS rows_checked, count(*) FILTER (WHERE part_number IS NOT NULL AND NOT regexp_full_match(part_number, '^PRT-[A-Z]+-[0-9]+$')) AS violations FROM spare_parts
UNION ALL
SELECT 'service_orders' AS table_name, 'order_id' AS column_name, count(order_id) AS rows_checked, count(*) FILTER (WHERE order_id IS NOT NULL AND NOT coalesce(regexp_full_match(order_id, '^SO-([0-9]{8})-[0-9]+$') AND CAST(try_strptime(regexp_extract(order_id, '^SO-([0-9]{8})-[0-9]+$', 1), '%Y%m%d') AS DATE) = order_date, false)) AS violations FROM service_orders
UNION ALL
SELECT 'service_orders' AS table_name, 'vehicle_id' AS column_name, count(vehicle_id) AS rows_checked, count(*) FILTER (WHERE vehicle_id IS NOT NULL AND NOT regexp_full_match(vehicle_id, '^VH-[A-Z0-9]+-[A-Z0-9]+-[0-9]{4}-[0-9]+$')) AS violations FROM service_orders
UNION ALL
SELECT 'service_order_items' AS table_name, 'item_id' AS column_name, count(item_id) AS rows_checked, count(*) FILTER (WHERE item_id IS NOT NULL AND NOT coalesce(regexp_full_match(item_id, '^ITM-([0-9]{8})-[0-9]+-[0-9]+$') AND CAST(try_strptime(regexp_extract(item_id, '^ITM-([0-9]{8})-[0-9]+-[0-9]+$', 1), '%Y%m%d') AS DATE) = order_date, false)) AS violations FROM service_order_items
UNION ALL
SELECT 'service_order_items' AS table_name, 'order_id' AS column_name, count(order_id) AS rows_checked, count(*) FILTER (WHERE order_id IS NOT NULL AND NOT coalesce(regexp_full_match(order_id, '^SO-([0-9]{8})-[0-9]+$') AND CAST(try_strptime(regexp_extract(order_id, '^SO-([0-9]{8})-[0-9]+$', 1), '%Y%m%d') AS DATE) = order_date, false)) AS violations FROM service_order_items
UNION ALL
SELECT 'service_order_items' AS table_name, 'part_number' AS column_name, count(part_number) AS rows_checked, count(*) FILTER (WHERE part_number IS NOT NULL AND NOT (regexp_full_match(part_number, '^PRT-[A-Z]+-[0-9]+$') OR part_number = 'LBR-001')) AS violations FROM service_order_items
UNION ALL
SELECT 'sales_orders' AS table_name, 'sale_id' AS column_name, count(sale_id) AS rows_checked, count(*) FILTER (WHERE sale_id IS NOT NULL AND NOT coalesce(regexp_full_match(sale_id, '^SL-([0-9]{8})-[0-9]+$') AND CAST(try_strptime(regexp_extract(sale_id, '^SL-([0-9]{8})-[0-9]+$', 1), '%Y%m%d') AS DATE) = sale_date, false)) AS violations FROM sales_orders
UNION ALL
SELECT 'sales_orders' AS table_name, 'vehicle_id' AS column_name, count(vehicle_id) AS rows_checked, count(*) FILTER (WHERE vehicle_id IS NOT NULL AND NOT regexp_full_match(vehicle_id, '^VH-[A-Z0-9]+-[A-Z0-9]+-[0-9]{4}-[0-9]+$')) AS violations FROM sales_orders
UNION ALL
SELECT 'warranty_claims' AS table_name, 'claim_id' AS column_name, count(claim_id) AS rows_checked, count(*) FILTER (WHERE claim_id IS NOT NULL AND NOT coalesce(regexp_full_match(claim_id, '^WC-([0-9]{8})-[0-9]+$') AND CAST(try_strptime(regexp_extract(claim_id, '^WC-([0-9]{8})-[0-9]+$', 1), '%Y%m%d') AS DATE) = claim_date, false)) AS violations FROM warranty_claims
UNION ALL
SELECT 'warranty_claims' AS table_name, 'vehicle_id' AS column_name, count(vehicle_id) AS rows_checked, count(*) FILTER (WHERE vehicle_id IS NOT NULL AND NOT regexp_full_match(vehicle_id, '^VH-[A-Z0-9]+-[A-Z0-9]+-[0-9]{4}-[0-9]+$')) AS violations FROM warranty_claims
