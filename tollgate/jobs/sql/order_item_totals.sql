-- Each order's parts and labour totals against the sums of its item lines (latest versions).
WITH i AS (SELECT order_id, count(*) AS lines,
                  coalesce(sum(total_price) FILTER (WHERE part_number IS DISTINCT FROM 'LBR-001'), 0.0) AS items_parts,
                  coalesce(sum(total_price) FILTER (WHERE part_number = 'LBR-001'), 0.0) AS items_labor
           FROM (SELECT * FROM service_order_items WHERE item_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY ingested_at DESC) = 1) GROUP BY order_id),
     o AS (SELECT order_id, total_parts_cost AS order_parts, total_labor_cost AS order_labor FROM (SELECT * FROM service_orders WHERE order_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1))
SELECT coalesce(i.order_id, o.order_id) AS order_id, coalesce(i.lines, 0) AS lines,
       coalesce(i.items_parts, 0.0) AS items_parts, coalesce(i.items_labor, 0.0) AS items_labor, o.order_parts, o.order_labor,
       CASE WHEN o.order_id IS NULL THEN 'missing_order' WHEN i.order_id IS NULL THEN 'no_items'
            WHEN abs(i.items_parts - o.order_parts) <= 1 AND abs(i.items_labor - o.order_labor) <= 1 THEN 'match'
            ELSE 'mismatch' END AS status
FROM i FULL OUTER JOIN o ON i.order_id = o.order_id
