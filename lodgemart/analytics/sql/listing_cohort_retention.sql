WITH members AS (
    SELECT listing_id, min(load_date) AS cohort, count(*) OVER (PARTITION BY min(load_date)) AS cohort_size
    FROM listing_snapshots GROUP BY listing_id
)
SELECT cohort, l.load_date, count(s.listing_id) AS listings, count(s.listing_id) / cohort_size AS retention
FROM members m
JOIN snapshot_loads l ON l.load_date >= cohort
LEFT JOIN listing_snapshots s ON s.listing_id = m.listing_id AND s.load_date = l.load_date
GROUP BY cohort, l.load_date, cohort_size
