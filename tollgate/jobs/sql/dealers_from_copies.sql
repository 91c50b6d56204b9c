-- One row per dealer with the city and region that most of its orders and sales name.
WITH a AS (SELECT dealer_id, order_id AS id, dealer_city AS c, dealer_region AS r FROM service_orders
           UNION ALL SELECT dealer_id, sale_id, dealer_city, dealer_region FROM sales_orders),
     c AS (SELECT dealer_id, c, count(DISTINCT id) AS n FROM a WHERE c IS NOT NULL GROUP BY dealer_id, c),
     r AS (SELECT dealer_id, r, count(DISTINCT id) AS n FROM a WHERE r IS NOT NULL GROUP BY dealer_id, r),
     bc AS (SELECT dealer_id, c, count(*) OVER (PARTITION BY dealer_id) > 1 AS x FROM c QUALIFY row_number() OVER (PARTITION BY dealer_id ORDER BY n DESC, c) = 1),
     br AS (SELECT dealer_id, r, count(*) OVER (PARTITION BY dealer_id) > 1 AS x FROM r QUALIFY row_number() OVER (PARTITION BY dealer_id ORDER BY n DESC, r) = 1),
     i AS (SELECT dealer_id FROM vehicles UNION SELECT dealer_id FROM warranty_claims UNION SELECT dealer_id FROM a)
SELECT i.dealer_id, bc.c AS dealer_city, br.r AS dealer_region, coalesce(bc.x, false) AS city_conflict, coalesce(br.x, false) AS region_conflict
FROM i LEFT JOIN bc ON bc.dealer_id = i.dealer_id LEFT JOIN br ON br.dealer_id = i.dealer_id WHERE i.dealer_id IS NOT NULL
