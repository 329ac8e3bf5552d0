WITH claims AS (
    SELECT load_date, host_id, calculated_host_listings_count AS reported,
           count(*) OVER (PARTITION BY load_date, host_id) AS actual_listings
    FROM listing_snapshots WHERE host_id IS NOT NULL
)
SELECT load_date, host_id, actual_listings, count(*) FILTER (reported <> actual_listings) AS disagreeing,
       min(reported) AS min_reported, max(reported) AS max_reported
FROM claims GROUP BY load_date, host_id, actual_listings HAVING disagreeing > 0
