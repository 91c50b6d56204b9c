-- Records of each day against the median of the same weekday in the four weeks before.
WITH k AS (SELECT DISTINCT 'service_orders' AS table_name, order_date AS d, order_id AS k FROM service_orders
           UNION ALL SELECT DISTINCT 'service_order_items', order_date, item_id FROM service_order_items
           UNION ALL SELECT DISTINCT 'sales_orders', sale_date, sale_id FROM sales_orders
           UNION ALL SELECT DISTINCT 'warranty_claims', claim_date, claim_id FROM warranty_claims),
     d AS (SELECT CAST(x AS DATE) AS d FROM (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2024-06-30', INTERVAL 1 DAY)) AS x)),
     n AS (SELECT t.table_name, d.d, count(k.k) AS records FROM d CROSS JOIN (SELECT DISTINCT table_name FROM k) t
           LEFT JOIN k ON k.table_name = t.table_name AND k.d = d.d GROUP BY t.table_name, d.d),
     e AS (SELECT n.table_name, n.d, n.records, CASE WHEN count(b.d) = 4 THEN median(b.records) END AS expected
           FROM n LEFT JOIN n b ON b.table_name = n.table_name AND datediff('day', b.d, n.d) IN (7, 14, 21, 28) GROUP BY n.table_name, n.d, n.records)
SELECT table_name, d AS business_date, records, expected,
       CASE WHEN expected IS NULL THEN 'unknown'
            WHEN abs(records - expected) > expected / 2 AND abs(records - expected) > 3 * sqrt(expected + 1)
            THEN CASE WHEN records < expected THEN 'low' ELSE 'high' END ELSE 'normal' END AS status FROM e
