-- Part numbers on at least 1% of all non-null item lines, with exact line counts.
SELECT part_number, CAST(count(*) AS DOUBLE) AS lines FROM service_order_items WHERE part_number IS NOT NULL
GROUP BY part_number HAVING count(*) >= 0.01 * (SELECT count(*) FROM service_order_items WHERE part_number IS NOT NULL)
