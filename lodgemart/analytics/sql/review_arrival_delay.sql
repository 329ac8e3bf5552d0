WITH loads AS (
    SELECT load_date, count(*) AS fact_rows, lag(load_date) OVER (ORDER BY load_date) AS previous_load_date
    FROM fact_reviews GROUP BY load_date
), arrivals AS (
    SELECT listing_id, review_date, min(load_date) AS load_date FROM resolved_reviews GROUP BY ALL
)
SELECT load_date, fact_rows, count(review_date) AS new_reviews,
       count(*) FILTER (review_date <= previous_load_date) AS late_reviews,
       median((load_date - review_date)::DOUBLE) AS median_delay, max(load_date - review_date)::INT AS max_delay
FROM loads LEFT JOIN arrivals USING (load_date)
GROUP BY load_date, fact_rows
