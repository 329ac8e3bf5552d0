WITH starts AS (
    SELECT neighbourhood, review_date - unnest(range(28))::INT AS window_start
    FROM stream_review_dedup JOIN newest_snapshots USING (listing_id)
    WHERE neighbourhood IS NOT NULL
)
SELECT neighbourhood, window_start, window_start + 28 AS window_end, count(*) AS reviews
FROM starts WHERE isodow(window_start) = 1 GROUP BY ALL
