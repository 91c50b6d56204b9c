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
