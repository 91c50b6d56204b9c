-- The five parts each dealer fitted most, labour excluded (latest versions).
SELECT dealer_id, CAST(rank AS INTEGER) AS rank, part_number, quantity FROM (
  SELECT o.dealer_id, i.part_number, CAST(sum(i.quantity) AS BIGINT) AS quantity,
         row_number() OVER (PARTITION BY o.dealer_id ORDER BY sum(i.quantity) DESC, i.part_number) AS rank
  FROM (SELECT * FROM service_order_items WHERE item_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY ingested_at DESC) = 1) i JOIN (SELECT * FROM service_orders WHERE order_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1) o ON o.order_id = i.order_id
  WHERE i.part_number IS NOT NULL AND i.part_number <> 'LBR-001' AND i.quantity IS NOT NULL
  GROUP BY o.dealer_id, i.part_number)
WHERE rank <= 5
