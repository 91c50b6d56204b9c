-- Configured checks of sales_orders, one filtered count per check, logical date 2024-06-30.
SELECT 'sales_orders' AS table_name, CAST(position AS INTEGER) AS position, check_name,
       CAST(violations AS BIGINT) AS violations, violations <= 0 AS passed
FROM (
  SELECT 1 AS position, 'no_null_sale_id' AS check_name, count(*) FILTER (WHERE sale_id IS NULL) AS violations FROM sales_orders
  UNION ALL
  SELECT 2 AS position, 'no_null_sale_date' AS check_name, count(*) FILTER (WHERE sale_date IS NULL) AS violations FROM sales_orders
  UNION ALL
  SELECT 3 AS position, 'no_null_dealer_id' AS check_name, count(*) FILTER (WHERE dealer_id IS NULL) AS violations FROM sales_orders
  UNION ALL
  SELECT 4 AS position, 'no_null_vehicle_id' AS check_name, count(*) FILTER (WHERE vehicle_id IS NULL) AS violations FROM sales_orders
  UNION ALL
  SELECT 5 AS position, 'no_negative_final_price' AS check_name, count(*) FILTER (WHERE final_price < 0) AS violations FROM sales_orders
  UNION ALL
  SELECT 6 AS position, 'no_negative_discount' AS check_name, count(*) FILTER (WHERE discount < 0) AS violations FROM sales_orders
  UNION ALL
  SELECT 7 AS position, 'valid_sale_type' AS check_name, count(*) FILTER (WHERE sale_type NOT IN ('Cash', 'Credit', 'Leasing')) AS violations FROM sales_orders
  UNION ALL
  SELECT 8 AS position, 'minimum_row_count' AS check_name, CASE WHEN count(*) < 5 THEN 1 ELSE 0 END AS violations FROM sales_orders
  UNION ALL
  SELECT 9 AS position, 'today_data_exists' AS check_name, CASE WHEN count(*) FILTER (WHERE sale_date = DATE '2024-06-30') = 0 THEN 1 ELSE 0 END AS violations FROM sales_orders
)
