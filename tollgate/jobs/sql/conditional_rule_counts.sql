-- Rows meeting each documented condition, and those breaking its consequence.
SELECT 'vehicles' AS table_name, 'electric_no_displacement' AS rule_name,
  count(*) FILTER (WHERE fuel_type = 'Electric') AS rows_checked,
  count(*) FILTER (WHERE fuel_type = 'Electric' AND engine_cc <> 0) AS violations FROM vehicles
UNION ALL
SELECT 'service_order_items', 'labor_quantity_one', count(*) FILTER (WHERE item_type = 'Labor'),
  count(*) FILTER (WHERE item_type = 'Labor' AND quantity <> 1) FROM service_order_items
UNION ALL
SELECT 'sales_orders', 'leasing_has_company', count(*) FILTER (WHERE sale_type = 'Leasing'),
  count(*) FILTER (WHERE sale_type = 'Leasing' AND (leasing_company IS NULL OR trim(leasing_company) = '')) FROM sales_orders
UNION ALL
SELECT 'warranty_claims', 'rejected_zero_approval', count(*) FILTER (WHERE claim_status = 'Rejected'),
  count(*) FILTER (WHERE claim_status = 'Rejected' AND approved_amount <> 0) FROM warranty_claims
