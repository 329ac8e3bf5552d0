WITH counted AS (
    SELECT neighbourhood, date_trunc('month', review_date)::DATE AS month_start,
           count(*) AS reviews, count(DISTINCT listing_id) AS reviewed_listings
    FROM distinct_reviews JOIN newest_snapshots USING (listing_id)
    WHERE neighbourhood IS NOT NULL GROUP BY ALL
), months AS (
    SELECT neighbourhood,
           unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM counted GROUP BY neighbourhood
), series AS (
    SELECT neighbourhood, month_start, coalesce(c.reviews, 0) AS reviews,
           coalesce(c.reviewed_listings, 0) AS reviewed_listings
    FROM months LEFT JOIN counted c USING (neighbourhood, month_start)
)
SELECT a.*, b.reviews AS prior_year_reviews, (a.reviews - b.reviews) * 100 / nullif(b.reviews, 0) AS growth_pct
FROM series a
LEFT JOIN series b ON b.neighbourhood = a.neighbourhood AND b.month_start = a.month_start - INTERVAL 12 MONTH
