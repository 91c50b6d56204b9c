-- Dealers with more than one copied city or region across service orders and sales.
WITH a AS (SELECT dealer_id, dealer_city, dealer_region FROM service_orders
           UNION ALL SELECT dealer_id, dealer_city, dealer_region FROM sales_orders),
     c AS (SELECT dealer_id, list(DISTINCT dealer_city ORDER BY dealer_city) FILTER (WHERE dealer_city IS NOT NULL) AS cities,
                  list(DISTINCT dealer_region ORDER BY dealer_region) FILTER (WHERE dealer_region IS NOT NULL) AS regions
           FROM a GROUP BY dealer_id)
SELECT dealer_id, coalesce(cities, []) AS cities, coalesce(regions, []) AS regions FROM c
WHERE len(coalesce(cities, [])) > 1 OR len(coalesce(regions, [])) > 1
