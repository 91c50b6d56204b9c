-- Monthly units, revenue and discount share per region and payment type (latest versions).
SELECT dealer_region, CAST(date_trunc('month', sale_date) AS DATE) AS month, sale_type, count(*) AS units,
       sum(final_price) AS revenue,
       CASE WHEN sum(otr_price) FILTER (WHERE discount IS NOT NULL AND otr_price IS NOT NULL) <> 0
            THEN sum(discount) FILTER (WHERE discount IS NOT NULL AND otr_price IS NOT NULL)
                 / sum(otr_price) FILTER (WHERE discount IS NOT NULL AND otr_price IS NOT NULL) END AS discount_share
FROM (SELECT * FROM sales_orders WHERE sale_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC) = 1) GROUP BY 1, 2, 3
