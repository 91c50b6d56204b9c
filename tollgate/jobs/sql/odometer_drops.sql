-- Visits whose odometer reading is below the vehicle's previous visit.
SELECT vehicle_id, order_id, order_date, mileage_in, previous_order_id, previous_mileage
FROM (SELECT vehicle_id, order_id, order_date, mileage_in,
             lag(order_id) OVER w AS previous_order_id, lag(mileage_in) OVER w AS previous_mileage
      FROM (SELECT * FROM service_orders WHERE order_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1) WHERE mileage_in IS NOT NULL AND order_date IS NOT NULL
      WINDOW w AS (PARTITION BY vehicle_id ORDER BY order_date, order_id))
WHERE mileage_in < previous_mileage
