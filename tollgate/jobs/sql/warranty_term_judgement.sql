-- Each claim against a 3-year warranty from its purchase date (latest versions).
SELECT c.claim_id, c.vehicle_id, c.purchase_date, v.vehicle_purchase_date,
       CAST(c.claim_date - c.purchase_date AS INTEGER) AS age_days,
       c.claim_date <= CAST(c.purchase_date + INTERVAL 3 YEAR AS DATE) AS eligible,
       c.purchase_date IS NOT DISTINCT FROM v.vehicle_purchase_date AS dates_agree
FROM (SELECT * FROM warranty_claims WHERE claim_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY ingested_at DESC) = 1) c
LEFT JOIN (SELECT vehicle_id, CASE WHEN count(*) = 1 THEN max(purchase_date) END AS vehicle_purchase_date
           FROM vehicles WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id) v ON v.vehicle_id = c.vehicle_id
