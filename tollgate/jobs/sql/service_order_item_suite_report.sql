-- Configured checks of service_order_items, one filtered count per check, logical date 2024-06-30.
SELECT 'service_order_items' AS table_name, CAST(position AS INTEGER) AS position, check_name,
       CAST(violations AS BIGINT) AS violations, violations <= 0 AS passed
FROM (
  SELECT 1 AS position, 'no_null_item_id' AS check_name, count(*) FILTER (WHERE item_id IS NULL) AS violations FROM service_order_items
  UNION ALL
  SELECT 2 AS position, 'no_null_order_id' AS check_name, count(*) FILTER (WHERE order_id IS NULL) AS violations FROM service_order_items
  UNION ALL
  SELECT 3 AS position, 'no_null_item_type' AS check_name, count(*) FILTER (WHERE item_type IS NULL) AS violations FROM service_order_items
  UNION ALL
  SELECT 4 AS position, 'no_null_part_name' AS check_name, count(*) FILTER (WHERE part_name IS NULL) AS violations FROM service_order_items
  UNION ALL
  SELECT 5 AS position, 'no_negative_price' AS check_name, count(*) FILTER (WHERE total_price < 0) AS violations FROM service_order_items
  UNION ALL
  SELECT 6 AS position, 'valid_item_type' AS check_name, count(*) FILTER (WHERE item_type NOT IN ('Part', 'Labor', 'Fluid', 'Consumable')) AS violations FROM service_order_items
  UNION ALL
  SELECT 7 AS position, 'minimum_row_count' AS check_name, CASE WHEN count(*) < 10 THEN 1 ELSE 0 END AS violations FROM service_order_items
  UNION ALL
  SELECT 8 AS position, 'today_data_exists' AS check_name, CASE WHEN count(*) FILTER (WHERE order_date = DATE '2024-06-30') = 0 THEN 1 ELSE 0 END AS violations FROM service_order_items
)
