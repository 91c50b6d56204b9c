-- The service-order day check as a custom SQL check: 1 when no order is dated 2024-06-30.
SELECT 'service_orders' AS table_name, CAST(1 AS INTEGER) AS position, 'today_data_exists' AS check_name,
       CAST(v AS BIGINT) AS violations, v <= 0 AS passed
FROM (SELECT CASE WHEN count(*) FILTER (WHERE order_date = DATE '2024-06-30') = 0 THEN 1 ELSE 0 END AS v FROM service_orders)
