SELECT r.listing_id, r.review_date, c.listing_sk, min(r.load_date) AS load_date, count(*) AS copies
FROM clean_reviews r
JOIN current_listings c ON c.listing_id = r.listing_id
ANTI JOIN distinct_reviews held ON held.listing_id = r.listing_id AND held.review_date = r.review_date
WHERE r.review_date IS NOT NULL
GROUP BY r.listing_id, r.review_date, c.listing_sk
