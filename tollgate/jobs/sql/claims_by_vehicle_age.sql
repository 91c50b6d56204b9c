-- Claims per vehicle-year by model and age, counted day by day over the stored history.
WITH d AS (SELECT CAST(x AS DATE) AS d FROM (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2024-06-30', INTERVAL 1 DAY)) AS x)),
     v AS (SELECT vehicle_id, brand, model, purchase_date AS p FROM vehicles WHERE purchase_date IS NOT NULL),
     c AS (SELECT vehicle_id, claim_date AS d FROM warranty_claims WHERE claim_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY ingested_at DESC) = 1),
     e AS (SELECT brand, model, p, d.d, 1 AS days, 0 AS claims FROM v JOIN d ON d.d >= p
           UNION ALL SELECT brand, model, p, c.d, 0, 1 FROM c JOIN v USING (vehicle_id) WHERE c.d >= p AND c.d BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'),
     a AS (SELECT brand, model, days, claims, year(d) - year(p)
                  - CASE WHEN CAST(p + to_years(CAST(year(d) - year(p) AS INTEGER)) AS DATE) > d THEN 1 ELSE 0 END AS age_years FROM e)
SELECT brand, model, age_years, sum(days) AS vehicle_days, sum(claims) AS claims, sum(claims) * 365.25 / sum(days) AS claims_per_vehicle_year
FROM a GROUP BY brand, model, age_years HAVING sum(days) > 0
