WITH counted AS (
    SELECT load_date, listing_id, count(*) AS review_rows FROM raw_reviews WHERE listing_id IS NOT NULL GROUP BY ALL
)
SELECT r.*, min(l.load_date) AS matched_load_date, min(l.load_date - r.load_date)::INT AS wait_days
FROM counted r
LEFT JOIN raw_listings l
  ON l.id = r.listing_id AND l.host_id IS NOT NULL AND l.load_date BETWEEN r.load_date AND r.load_date + 35
GROUP BY ALL
