-- Vehicles each dealer sold, and those serviced later anywhere or at that dealer (latest versions).
WITH s AS (SELECT dealer_id, vehicle_id, min(sale_date) AS first_sale FROM (SELECT * FROM sales_orders WHERE sale_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC) = 1) WHERE sale_date IS NOT NULL GROUP BY 1, 2),
     o AS (SELECT * FROM (SELECT * FROM service_orders WHERE order_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1) WHERE status IS DISTINCT FROM 'Cancelled' AND order_date IS NOT NULL)
SELECT s.dealer_id, count(*) AS vehicles_sold,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM o WHERE o.vehicle_id = s.vehicle_id AND o.order_date >= s.first_sale)) AS returned_any,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM o WHERE o.vehicle_id = s.vehicle_id AND o.dealer_id = s.dealer_id
                                      AND o.order_date >= s.first_sale)) AS returned_same
FROM s GROUP BY s.dealer_id
