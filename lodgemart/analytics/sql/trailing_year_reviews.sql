SELECT listing_id, review_date, row_number() OVER timeline AS reviews_to_date,
       count(*) OVER (timeline RANGE INTERVAL 364 DAY PRECEDING) AS reviews_last_365,
       (review_date - lag(review_date) OVER timeline)::INT AS days_since_previous
FROM distinct_reviews
WINDOW timeline AS (PARTITION BY listing_id ORDER BY review_date)
