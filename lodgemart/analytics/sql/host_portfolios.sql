-- Each host's totals in the latest load.
SELECT host_id, count(*) AS listings, sum(coalesce(number_of_reviews, 0))::BIGINT AS reviews, sum(revenue) AS revenue
FROM latest_snapshots WHERE host_id IS NOT NULL GROUP BY host_id
