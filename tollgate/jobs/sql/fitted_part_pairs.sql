-- Pairs of parts that at least 1% of the orders with parts hold together.
WITH f AS (SELECT DISTINCT order_id, part_number AS p FROM service_order_items WHERE part_number IS NOT NULL AND part_number <> 'LBR-001'),
     t AS (SELECT count(DISTINCT order_id) AS n FROM f),
     c AS (SELECT p, count(*) AS held FROM f GROUP BY p),
     x AS (SELECT a.p AS part_a, b.p AS part_b, count(*) AS orders FROM f a JOIN f b ON a.order_id = b.order_id AND a.p < b.p GROUP BY ALL)
SELECT part_a, part_b, orders, orders / n AS support, orders / a.held AS confidence_ab, orders / b.held AS confidence_ba,
       (orders / n) / ((a.held / n) * (b.held / n)) AS lift
FROM x CROSS JOIN t JOIN c a ON a.p = part_a JOIN c b ON b.p = part_b WHERE orders / n >= 0.01
