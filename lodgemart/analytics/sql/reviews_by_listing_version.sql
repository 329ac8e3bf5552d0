WITH credited AS (
    SELECT r.*, v.listing_sk, v.name, v.license
    FROM distinct_reviews r
    LEFT JOIN dim_listing v
      ON v.listing_id = r.listing_id
     AND v.effective_from <= r.review_date + INTERVAL 12 HOUR
     AND coalesce(v.effective_to, 'infinity') > r.review_date + INTERVAL 12 HOUR
    QUALIFY row_number() OVER (PARTITION BY r.listing_id, r.review_date ORDER BY v.listing_sk DESC) = 1
)
SELECT listing_id, listing_sk, name, license, count(*) AS reviews,
       min(review_date) AS first_review, max(review_date) AS last_review
FROM credited GROUP BY ALL
