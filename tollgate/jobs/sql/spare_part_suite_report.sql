-- Configured checks of spare_parts, one filtered count per check.
SELECT 'spare_parts' AS table_name, CAST(position AS INTEGER) AS position, check_name,
       CAST(violations AS BIGINT) AS violations, violations <= 0 AS passed
FROM (
  SELECT 1 AS position, 'no_null_part_number' AS check_name, count(*) FILTER (WHERE part_number IS NULL) AS violations FROM spare_parts
  UNION ALL
  SELECT 2 AS position, 'no_null_part_name' AS check_name, count(*) FILTER (WHERE part_name IS NULL) AS violations FROM spare_parts
  UNION ALL
  SELECT 3 AS position, 'no_null_category' AS check_name, count(*) FILTER (WHERE category IS NULL) AS violations FROM spare_parts
  UNION ALL
  SELECT 4 AS position, 'no_negative_price' AS check_name, count(*) FILTER (WHERE unit_price < 0) AS violations FROM spare_parts
  UNION ALL
  SELECT 5 AS position, 'minimum_row_count' AS check_name, CASE WHEN count(*) < 10 THEN 1 ELSE 0 END AS violations FROM spare_parts
)
