-- Estimated against actual hours of completed orders per technician (latest versions).
SELECT technician_id, count(*) AS orders, sum(estimated_hours) AS estimated, sum(actual_hours) AS actual,
       CASE WHEN sum(actual_hours) <> 0 THEN sum(estimated_hours) / sum(actual_hours) END AS efficiency
FROM (SELECT * FROM service_orders WHERE order_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1) WHERE status = 'Completed' AND technician_id IS NOT NULL AND estimated_hours IS NOT NULL AND actual_hours IS NOT NULL
GROUP BY technician_id
