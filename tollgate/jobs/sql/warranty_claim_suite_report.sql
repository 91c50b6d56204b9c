-- Configured checks of warranty_claims, one filtered count per check, logical date 2024-06-30.
SELECT 'warranty_claims' AS table_name, CAST(position AS INTEGER) AS position, check_name,
       CAST(violations AS BIGINT) AS violations, violations <= 0 AS passed
FROM (
  SELECT 1 AS position, 'no_null_claim_id' AS check_name, count(*) FILTER (WHERE claim_id IS NULL) AS violations FROM warranty_claims
  UNION ALL
  SELECT 2 AS position, 'no_null_claim_date' AS check_name, count(*) FILTER (WHERE claim_date IS NULL) AS violations FROM warranty_claims
  UNION ALL
  SELECT 3 AS position, 'no_null_vehicle_id' AS check_name, count(*) FILTER (WHERE vehicle_id IS NULL) AS violations FROM warranty_claims
  UNION ALL
  SELECT 4 AS position, 'no_null_component' AS check_name, count(*) FILTER (WHERE component IS NULL) AS violations FROM warranty_claims
  UNION ALL
  SELECT 5 AS position, 'no_negative_amount' AS check_name, count(*) FILTER (WHERE claim_amount < 0) AS violations FROM warranty_claims
  UNION ALL
  SELECT 6 AS position, 'valid_claim_status' AS check_name, count(*) FILTER (WHERE claim_status NOT IN ('Submitted', 'Approved', 'Rejected', 'Paid')) AS violations FROM warranty_claims
  UNION ALL
  SELECT 7 AS position, 'valid_claim_type' AS check_name, count(*) FILTER (WHERE claim_type NOT IN ('Parts', 'Labor', 'Both')) AS violations FROM warranty_claims
  UNION ALL
  SELECT 8 AS position, 'minimum_row_count' AS check_name, CASE WHEN count(*) < 3 THEN 1 ELSE 0 END AS violations FROM warranty_claims
  UNION ALL
  SELECT 9 AS position, 'today_data_exists' AS check_name, CASE WHEN count(*) FILTER (WHERE claim_date = DATE '2024-06-30') = 0 THEN 1 ELSE 0 END AS violations FROM warranty_claims
)
