-- Visits, first and last visit, completed spend and highest odometer per vehicle (latest versions).
SELECT vehicle_id, count(*) FILTER (WHERE status IS DISTINCT FROM 'Cancelled') AS visits,
       min(order_date) FILTER (WHERE status IS DISTINCT FROM 'Cancelled') AS first_visit,
       max(order_date) FILTER (WHERE status IS DISTINCT FROM 'Cancelled') AS last_visit,
       coalesce(sum(total_cost) FILTER (WHERE status = 'Completed'), 0.0) AS spend, max(mileage_in) AS max_mileage
FROM (SELECT * FROM service_orders WHERE order_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1) GROUP BY vehicle_id
