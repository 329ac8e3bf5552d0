WITH holdings AS (
    SELECT neighbourhood, host_id, count(*) AS held,
           count(*) / sum(count(*)) OVER (PARTITION BY neighbourhood) AS share,
           sum(count(*)) OVER (PARTITION BY host_id) AS portfolio
    FROM latest_snapshots WHERE host_id IS NOT NULL GROUP BY neighbourhood, host_id
)
SELECT neighbourhood, sum(held)::BIGINT AS listings, count(*) AS hosts, sum(share * share) AS concentration,
       first(host_id ORDER BY held DESC, host_id) AS top_host_id, max(share) AS top_share,
       coalesce(sum(share) FILTER (portfolio >= 2), 0) AS multi_host_share
FROM holdings GROUP BY neighbourhood
