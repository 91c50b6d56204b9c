-- Rows with all operands present, and those off by more than 1 rupiah, per documented sum.
SELECT 'service_orders' AS table_name, 'order_total' AS rule_name,
  count(*) FILTER (WHERE total_cost IS NOT NULL AND total_parts_cost IS NOT NULL AND total_labor_cost IS NOT NULL) AS rows_checked,
  count(*) FILTER (WHERE abs(total_cost - (total_parts_cost + total_labor_cost)) > 1) AS violations FROM service_orders
UNION ALL
SELECT 'service_order_items', 'item_total',
  count(*) FILTER (WHERE total_price IS NOT NULL AND unit_price IS NOT NULL AND quantity IS NOT NULL),
  count(*) FILTER (WHERE abs(total_price - unit_price * quantity) > 1) FROM service_order_items
UNION ALL
SELECT 'sales_orders', 'final_price',
  count(*) FILTER (WHERE final_price IS NOT NULL AND otr_price IS NOT NULL AND discount IS NOT NULL),
  count(*) FILTER (WHERE abs(final_price - (otr_price - discount)) > 1) FROM sales_orders
