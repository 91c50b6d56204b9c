-- Row-level suite checks of each transaction table, counted per business date.
SELECT 'service_orders' AS table_name, order_date AS business_date, 'no_null_order_id' AS check_name, count(*) AS rows, count(*) FILTER (WHERE order_id IS NULL) AS violations FROM service_orders GROUP BY order_date
UNION ALL
SELECT 'service_orders' AS table_name, order_date AS business_date, 'no_null_order_date' AS check_name, count(*) AS rows, count(*) FILTER (WHERE order_date IS NULL) AS violations FROM service_orders GROUP BY order_date
UNION ALL
SELECT 'service_orders' AS table_name, order_date AS business_date, 'no_null_dealer_id' AS check_name, count(*) AS rows, count(*) FILTER (WHERE dealer_id IS NULL) AS violations FROM service_orders GROUP BY order_date
UNION ALL
SELECT 'service_orders' AS table_name, order_date AS business_date, 'no_null_vehicle_id' AS check_name, count(*) AS rows, count(*) FILTER (WHERE vehicle_id IS NULL) AS violations FROM service_orders GROUP BY order_date
UNION ALL
SELECT 'service_orders' AS table_name, order_date AS business_date, 'no_null_service_type' AS check_name, count(*) AS rows, count(*) FILTER (WHERE service_type IS NULL) AS violations FROM service_orders GROUP BY order_date
UNION ALL
SELECT 'service_orders' AS table_name, order_date AS business_date, 'no_negative_total_cost' AS check_name, count(*) AS rows, count(*) FILTER (WHERE total_cost < 0) AS violations FROM service_orders GROUP BY order_date
UNION ALL
SELECT 'service_orders' AS table_name, order_date AS business_date, 'valid_status' AS check_name, count(*) AS rows, count(*) FILTER (WHERE status NOT IN ('Open', 'In Progress', 'Completed', 'Cancelled')) AS violations FROM service_orders GROUP BY order_date
UNION ALL
SELECT 'service_orders' AS table_name, order_date AS business_date, 'valid_service_type' AS check_name, count(*) AS rows, count(*) FILTER (WHERE service_type NOT IN ('Periodic', 'Repair', 'Body & Paint', 'PDI', 'Recall')) AS violations FROM service_orders GROUP BY order_date
UNION ALL
SELECT 'service_order_items' AS table_name, order_date AS business_date, 'no_null_item_id' AS check_name, count(*) AS rows, count(*) FILTER (WHERE item_id IS NULL) AS violations FROM service_order_items GROUP BY order_date
UNION ALL
SELECT 'service_order_items' AS table_name, order_date AS business_date, 'no_null_order_id' AS check_name, count(*) AS rows, count(*) FILTER (WHERE order_id IS NULL) AS violations FROM service_order_items GROUP BY order_date
UNION ALL
SELECT 'service_order_items' AS table_name, order_date AS business_date, 'no_null_item_type' AS check_name, count(*) AS rows, count(*) FILTER (WHERE item_type IS NULL) AS violations FROM service_order_items GROUP BY order_date
UNION ALL
SELECT 'service_order_items' AS table_name, order_date AS business_date, 'no_null_part_name' AS check_name, count(*) AS rows, count(*) FILTER (WHERE part_name IS NULL) AS violations FROM service_order_items GROUP BY order_date
UNION ALL
SELECT 'service_order_items' AS table_name, order_date AS business_date, 'no_negative_price' AS check_name, count(*) AS rows, count(*) FILTER (WHERE total_price < 0) AS violations FROM service_order_items GROUP BY order_date
UNION ALL
SELECT 'service_order_items' AS table_name, order_date AS business_date, 'valid_item_type' AS check_name, count(*) AS rows, count(*) FILTER (WHERE item_type NOT IN ('Part', 'Labor', 'Fluid', 'Consumable')) AS violations FROM service_order_items GROUP BY order_date
UNION ALL
SELECT 'sales_orders' AS table_name, sale_date AS business_date, 'no_null_sale_id' AS check_name, count(*) AS rows, count(*) FILTER (WHERE sale_id IS NULL) AS violations FROM sales_orders GROUP BY sale_date
UNION ALL
SELECT 'sales_orders' AS table_name, sale_date AS business_date, 'no_null_sale_date' AS check_name, count(*) AS rows, count(*) FILTER (WHERE sale_date IS NULL) AS violations FROM sales_orders GROUP BY sale_date
UNION ALL
SELECT 'sales_orders' AS table_name, sale_date AS business_date, 'no_null_dealer_id' AS check_name, count(*) AS rows, count(*) FILTER (WHERE dealer_id IS NULL) AS violations FROM sales_orders GROUP BY sale_date
UNION ALL
SELECT 'sales_orders' AS table_name, sale_date AS business_date, 'no_null_vehicle_id' AS check_name, count(*) AS rows, count(*) FILTER (WHERE vehicle_id IS NULL) AS violations FROM sales_orders GROUP BY sale_date
UNION ALL
SELECT 'sales_orders' AS table_name, sale_date AS business_date, 'no_negative_final_price' AS check_name, count(*) AS rows, count(*) FILTER (WHERE final_price < 0) AS violations FROM sales_orders GROUP BY sale_date
UNION ALL
SELECT 'sales_orders' AS table_name, sale_date AS business_date, 'no_negative_discount' AS check_name, count(*) AS rows, count(*) FILTER (WHERE discount < 0) AS violations FROM sales_orders GROUP BY sale_date
UNION ALL
SELECT 'sales_orders' AS table_name, sale_date AS business_date, 'valid_sale_type' AS check_name, count(*) AS rows, count(*) FILTER (WHERE sale_type NOT IN ('Cash', 'Credit', 'Leasing')) AS violations FROM sales_orders GROUP BY sale_date
UNION ALL
SELECT 'warranty_claims' AS table_name, claim_date AS business_date, 'no_null_claim_id' AS check_name, count(*) AS rows, count(*) FILTER (WHERE claim_id IS NULL) AS violations FROM warranty_claims GROUP BY claim_date
UNION ALL
SELECT 'warranty_claims' AS table_name, claim_date AS business_date, 'no_null_claim_date' AS check_name, count(*) AS rows, count(*) FILTER (WHERE claim_date IS NULL) AS violations FROM warranty_claims GROUP BY claim_date
UNION ALL
SELECT 'warranty_claims' AS table_name, claim_date AS business_date, 'no_null_vehicle_id' AS check_name, count(*) AS rows, count(*) FILTER (WHERE vehicle_id IS NULL) AS violations FROM warranty_claims GROUP BY claim_date
UNION ALL
SELECT 'warranty_claims' AS table_name, claim_date AS business_date, 'no_null_component' AS check_name, count(*) AS rows, count(*) FILTER (WHERE component IS NULL) AS violations FROM warranty_claims GROUP BY claim_date
UNION ALL
SELECT 'warranty_claims' AS table_name, claim_date AS business_date, 'no_negative_amount' AS check_name, count(*) AS rows, count(*) FILTER (WHERE claim_amount < 0) AS violations FROM warranty_claims GROUP BY claim_date
UNION ALL
SELECT 'warranty_claims' AS table_name, claim_date AS business_date, 'valid_claim_status' AS check_name, count(*) AS rows, count(*) FILTER (WHERE claim_status NOT IN ('Submitted', 'Approved', 'Rejected', 'Paid')) AS violations FROM warranty_claims GROUP BY claim_date
UNION ALL
SELECT 'warranty_claims' AS table_name, claim_date AS business_date, 'valid_claim_type' AS check_name, count(*) AS rows, count(*) FILTER (WHERE claim_type NOT IN ('Parts', 'Labor', 'Both')) AS violations FROM warranty_claims GROUP BY claim_date
