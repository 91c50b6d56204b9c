-- Leasing sales per company and their share of the region's leasing sales (latest versions).
SELECT dealer_region, leasing_company, sales, sales * 1.0 / sum(sales) OVER (PARTITION BY dealer_region) AS share
FROM (SELECT dealer_region, leasing_company, count(*) AS sales FROM (SELECT * FROM sales_orders WHERE sale_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC) = 1) WHERE sale_type = 'Leasing' GROUP BY 1, 2)
