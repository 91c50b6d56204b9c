-- Completed warranty orders with no claim for the vehicle within 30 days either side (latest versions).
SELECT o.order_id, o.vehicle_id, o.dealer_id, o.order_date, o.total_cost
FROM (SELECT * FROM service_orders WHERE order_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1) o
WHERE o.is_warranty AND o.status = 'Completed' AND o.order_date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM (SELECT * FROM warranty_claims WHERE claim_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY ingested_at DESC) = 1) c WHERE c.vehicle_id = o.vehicle_id AND c.claim_date IS NOT NULL
                  AND c.claim_date BETWEEN o.order_date - INTERVAL 30 DAY AND o.order_date + INTERVAL 30 DAY)
