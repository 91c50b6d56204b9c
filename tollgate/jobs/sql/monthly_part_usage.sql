-- Monthly lines, quantity and revenue per part number, labour lines excluded (latest versions).
SELECT part_number, CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS lines,
       CAST(sum(quantity) AS BIGINT) AS quantity, sum(total_price) AS revenue
FROM (SELECT * FROM service_order_items WHERE item_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY ingested_at DESC) = 1) WHERE part_number IS NOT NULL AND part_number <> 'LBR-001' GROUP BY 1, 2
