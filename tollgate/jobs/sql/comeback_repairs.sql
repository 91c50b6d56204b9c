-- Repairs followed within 30 days by another repair of the same component on the same vehicle.
SELECT vehicle_id, component, order_id, next_order_id, CAST(next_date - order_date AS INTEGER) AS days_between
FROM (SELECT vehicle_id, component, order_id, order_date,
             lead(order_id) OVER w AS next_order_id, lead(order_date) OVER w AS next_date
      FROM (SELECT * FROM service_orders WHERE order_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1) WHERE service_type = 'Repair' AND status IS DISTINCT FROM 'Cancelled'
           AND component IS NOT NULL AND order_date IS NOT NULL
      WINDOW w AS (PARTITION BY vehicle_id, component ORDER BY order_date, order_id))
WHERE next_order_id IS NOT NULL AND next_date - order_date <= 30
