-- Orders, completed, warranty orders and completed revenue per dealer and day (latest versions).
SELECT dealer_id, order_date, count(*) AS orders, count(*) FILTER (WHERE status = 'Completed') AS completed,
       count(*) FILTER (WHERE is_warranty) AS warranty,
       coalesce(sum(total_cost) FILTER (WHERE status = 'Completed'), 0.0) AS revenue
FROM (SELECT * FROM service_orders WHERE order_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1) GROUP BY dealer_id, order_date
