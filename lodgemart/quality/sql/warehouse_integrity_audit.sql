SELECT 'host_current' AS check_name, count(*) AS violations
FROM (SELECT 1 FROM dim_host GROUP BY host_id HAVING count(*) FILTER (is_current) <> 1)
UNION ALL
SELECT 'listing_current', count(*)
FROM (SELECT 1 FROM dim_listing GROUP BY listing_id HAVING count(*) FILTER (is_current) <> 1)
UNION ALL
SELECT 'host_overlap', count(*)
FROM dim_host a JOIN dim_host b ON a.host_id = b.host_id AND a.host_sk < b.host_sk
WHERE greatest(a.effective_from, b.effective_from) < least(a.effective_to, b.effective_to, 'infinity')
UNION ALL
SELECT 'listing_overlap', count(*)
FROM dim_listing a JOIN dim_listing b ON a.listing_id = b.listing_id AND a.listing_sk < b.listing_sk
WHERE greatest(a.effective_from, b.effective_from) < least(a.effective_to, b.effective_to, 'infinity')
UNION ALL
SELECT 'snapshot_dangling', count(*)
FROM fact_listing_snapshots
WHERE listing_sk NOT IN (SELECT listing_sk FROM dim_listing)
   OR host_sk NOT IN (SELECT host_sk FROM dim_host)
   OR neighbourhood_sk NOT IN (SELECT neighbourhood_sk FROM dim_neighbourhood)
   OR room_type_sk NOT IN (SELECT room_type_sk FROM dim_room_type)
   OR (last_review_date_sk IS NOT NULL AND last_review_date_sk NOT IN (SELECT date_sk FROM dim_date))
UNION ALL
SELECT 'review_dangling', count(*)
FROM fact_reviews
WHERE listing_sk NOT IN (SELECT listing_sk FROM dim_listing) OR date_sk NOT IN (SELECT date_sk FROM dim_date)
UNION ALL
SELECT 'snapshot_grain', count(*)
FROM (SELECT 1 FROM resolved_snapshots WHERE listing_id IS NOT NULL GROUP BY listing_id, load_date HAVING count(*) > 1)
UNION ALL
SELECT 'review_grain', count(*) - count(DISTINCT (listing_sk, date_sk)) FROM fact_reviews
UNION ALL
SELECT 'latest_on_closed', count(*)
FROM fact_listing_snapshots
WHERE load_date = (SELECT max(load_date) FROM fact_listing_snapshots)
  AND (listing_sk IN (SELECT listing_sk FROM dim_listing WHERE NOT is_current)
       OR host_sk IN (SELECT host_sk FROM dim_host WHERE NOT is_current)
       OR neighbourhood_sk IN (SELECT neighbourhood_sk FROM dim_neighbourhood WHERE NOT is_current))
