-- Claim counts, approval rate and amounts per brand, model and component (latest versions).
SELECT brand, model, component, count(*) AS claims,
       count(*) FILTER (WHERE claim_status IN ('Approved', 'Paid')) AS approved,
       count(*) FILTER (WHERE claim_status = 'Rejected') AS rejected,
       CASE WHEN count(*) FILTER (WHERE claim_status IN ('Approved', 'Paid', 'Rejected')) > 0
            THEN count(*) FILTER (WHERE claim_status IN ('Approved', 'Paid')) * 1.0
                 / count(*) FILTER (WHERE claim_status IN ('Approved', 'Paid', 'Rejected')) END AS approval_rate,
       sum(claim_amount) AS claimed, sum(approved_amount) AS granted
FROM (SELECT * FROM warranty_claims WHERE claim_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY ingested_at DESC) = 1) GROUP BY brand, model, component
