SELECT c.listing_id, c.load_date, c.previous_price, c.price,
       count(*) FILTER (r.review_date - c.load_date BETWEEN -60 AND -1) AS reviews_before,
       count(*) FILTER (r.review_date - c.load_date BETWEEN 0 AND 59) AS reviews_after,
       (SELECT max(load_date) FROM fact_listing_snapshots) - c.load_date >= 60 AS complete
FROM price_trend c LEFT JOIN distinct_reviews r ON r.listing_id = c.listing_id
WHERE c.price > 0 AND c.previous_price > 0 AND abs(c.price_change) * 10 >= c.previous_price
GROUP BY c.listing_id, c.load_date, c.previous_price, c.price
