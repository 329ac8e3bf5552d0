WITH days AS (
    SELECT as_of, (SELECT max(load_date) FROM fact_listing_snapshots WHERE load_date < as_of) AS load_date
    FROM unnest([DATE '2025-04-01', DATE '2025-07-01', DATE '2025-10-01', DATE '2026-01-01']) quarters (as_of)
), counted AS (
    SELECT as_of, host_id, count(*) AS listings
    FROM days JOIN listing_snapshots USING (load_date) WHERE host_id IS NOT NULL GROUP BY ALL
)
SELECT p.*, h.host_name, c.host_name AS current_name, h.host_name IS DISTINCT FROM c.host_name AS renamed_since
FROM counted p
LEFT JOIN current_hosts c ON c.host_id = p.host_id
LEFT JOIN dim_host h
  ON h.host_id = p.host_id AND h.effective_from <= p.as_of AND coalesce(h.effective_to, 'infinity') > p.as_of
QUALIFY row_number() OVER (PARTITION BY p.as_of, p.host_id ORDER BY h.host_sk DESC) = 1
