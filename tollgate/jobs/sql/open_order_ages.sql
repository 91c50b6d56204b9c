-- Open and in-progress orders dated on or before 2024-06-30, with their age in days (latest versions).
SELECT order_id, dealer_id, status, order_date, CAST(DATE '2024-06-30' - order_date AS INTEGER) AS age_days
FROM (SELECT * FROM service_orders WHERE order_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1) WHERE status IN ('Open', 'In Progress') AND order_date <= DATE '2024-06-30'
