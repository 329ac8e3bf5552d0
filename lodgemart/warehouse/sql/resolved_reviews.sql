-- The review facts whose keys both resolve.
SELECT f.*, l.listing_id, d.full_date AS review_date
FROM fact_reviews f
JOIN dim_listing l ON l.listing_sk = f.listing_sk
JOIN dim_date d ON d.date_sk = f.date_sk
