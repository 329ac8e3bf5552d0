WITH orphans AS (
    SELECT r.load_date, r.listing_id, count(*) AS review_rows
    FROM raw_reviews r ANTI JOIN raw_listings l ON l.id = r.listing_id AND l.load_date = r.load_date
    WHERE r.listing_id IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       CASE WHEN listing_id IN (SELECT listing_id FROM dim_listing) THEN 'warehouse'
            WHEN listing_id IN (SELECT id FROM raw_listings l WHERE l.load_date < o.load_date) THEN 'earlier_load'
            WHEN listing_id IN (SELECT id FROM raw_listings l WHERE l.load_date > o.load_date) THEN 'later_load'
            ELSE 'nowhere' END AS known_from
FROM orphans o
