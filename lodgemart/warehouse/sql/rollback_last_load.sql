WITH cutoff AS (
    SELECT coalesce(max(load_date)::TIMESTAMP, 'infinity') AS start FROM fact_listing_snapshots
), remaining AS (
    SELECT * FROM fact_listing_snapshots WHERE load_date < (SELECT start FROM cutoff)
), versions AS (
    SELECT 'host' AS dimension, host_sk AS sk, effective_from, effective_to AS closed_at, is_current AS was_current,
           (SELECT count(*) FROM remaining f WHERE f.host_sk = d.host_sk) AS snapshot_rows
    FROM dim_host d
    UNION ALL
    SELECT 'listing', listing_sk, effective_from, effective_to, is_current,
           (SELECT count(*) FROM remaining f WHERE f.listing_sk = d.listing_sk)
    FROM dim_listing d
    UNION ALL
    SELECT 'neighbourhood', neighbourhood_sk, effective_from, effective_to, is_current,
           (SELECT count(*) FROM remaining f WHERE f.neighbourhood_sk = d.neighbourhood_sk)
    FROM dim_neighbourhood d
), judged AS (
    SELECT *, coalesce(closed_at >= (SELECT start FROM cutoff), false) AS reopened
    FROM versions WHERE effective_from < (SELECT start FROM cutoff)
)
SELECT dimension, sk, effective_from, CASE WHEN NOT reopened THEN closed_at END AS effective_to,
       was_current OR reopened AS is_current, reopened, snapshot_rows
FROM judged
