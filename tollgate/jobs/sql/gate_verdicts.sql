-- Verdict per table from the vehicle and service-order suites.
WITH r AS (
-- Configured checks of vehicles, one filtered count per check.
SELECT 'vehicles' AS table_name, CAST(position AS INTEGER) AS position, check_name,
       CAST(violations AS BIGINT) AS violations, violations <= 0 AS passed
FROM (
  SELECT 1 AS position, 'no_null_vehicle_id' AS check_name, count(*) FILTER (WHERE vehicle_id IS NULL) AS violations FROM vehicles
  UNION ALL
  SELECT 2 AS position, 'no_null_brand' AS check_name, count(*) FILTER (WHERE brand IS NULL) AS violations FROM vehicles
  UNION ALL
  SELECT 3 AS position, 'no_null_model' AS check_name, count(*) FILTER (WHERE model IS NULL) AS violations FROM vehicles
  UNION ALL
  SELECT 4 AS position, 'no_null_plate' AS check_name, count(*) FILTER (WHERE plate_number IS NULL) AS violations FROM vehicles
  UNION ALL
  SELECT 5 AS position, 'no_null_year' AS check_name, count(*) FILTER (WHERE year IS NULL) AS violations FROM vehicles
  UNION ALL
  SELECT 6 AS position, 'valid_year_range' AS check_name, count(*) FILTER (WHERE year < 2018 OR year > 2024) AS violations FROM vehicles
  UNION ALL
  SELECT 7 AS position, 'minimum_row_count' AS check_name, CASE WHEN count(*) < 100 THEN 1 ELSE 0 END AS violations FROM vehicles
)

UNION ALL
-- Configured checks of service_orders, one filtered count per check, logical date 2024-06-30.
SELECT 'service_orders' AS table_name, CAST(position AS INTEGER) AS position, check_name,
       CAST(violations AS BIGINT) AS violations, violations <= 0 AS passed
FROM (
  SELECT 1 AS position, 'no_null_order_id' AS check_name, count(*) FILTER (WHERE order_id IS NULL) AS violations FROM service_orders
  UNION ALL
  SELECT 2 AS position, 'no_null_order_date' AS check_name, count(*) FILTER (WHERE order_date IS NULL) AS violations FROM service_orders
  UNION ALL
  SELECT 3 AS position, 'no_null_dealer_id' AS check_name, count(*) FILTER (WHERE dealer_id IS NULL) AS violations FROM service_orders
  UNION ALL
  SELECT 4 AS position, 'no_null_vehicle_id' AS check_name, count(*) FILTER (WHERE vehicle_id IS NULL) AS violations FROM service_orders
  UNION ALL
  SELECT 5 AS position, 'no_null_service_type' AS check_name, count(*) FILTER (WHERE service_type IS NULL) AS violations FROM service_orders
  UNION ALL
  SELECT 6 AS position, 'no_negative_total_cost' AS check_name, count(*) FILTER (WHERE total_cost < 0) AS violations FROM service_orders
  UNION ALL
  SELECT 7 AS position, 'valid_status' AS check_name, count(*) FILTER (WHERE status NOT IN ('Open', 'In Progress', 'Completed', 'Cancelled')) AS violations FROM service_orders
  UNION ALL
  SELECT 8 AS position, 'valid_service_type' AS check_name, count(*) FILTER (WHERE service_type NOT IN ('Periodic', 'Repair', 'Body & Paint', 'PDI', 'Recall')) AS violations FROM service_orders
  UNION ALL
  SELECT 9 AS position, 'minimum_row_count' AS check_name, CASE WHEN count(*) < 10 THEN 1 ELSE 0 END AS violations FROM service_orders
  UNION ALL
  SELECT 10 AS position, 'today_data_exists' AS check_name, CASE WHEN count(*) FILTER (WHERE order_date = DATE '2024-06-30') = 0 THEN 1 ELSE 0 END AS violations FROM service_orders
)

)
SELECT table_name, bool_and(passed) AS passed,
       coalesce(list(check_name ORDER BY position) FILTER (WHERE NOT passed), []) AS failed_checks
FROM r GROUP BY table_name
