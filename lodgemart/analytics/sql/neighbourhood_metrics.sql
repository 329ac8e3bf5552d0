WITH activity AS (
    SELECT f.*, n.neighbourhood, coalesce(number_of_reviews, 0)::BIGINT + coalesce(number_of_reviews_ltm, 0) AS reviews
    FROM fact_listing_snapshots f
    JOIN dim_neighbourhood n USING (neighbourhood_sk)
    JOIN snapshot_loads USING (load_date)
    WHERE loads_ago = 0 AND n.is_current
)
SELECT neighbourhood, count(DISTINCT listing_sk) AS supply_listings, sum(reviews)::BIGINT AS total_reviews,
       avg(reviews) AS avg_reviews_per_listing, count(*) FILTER (availability_365 > 0) AS active_listings
FROM activity GROUP BY neighbourhood
