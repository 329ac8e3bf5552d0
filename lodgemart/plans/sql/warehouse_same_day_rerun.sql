WITH listings AS (
    SELECT * FROM loadable_rows
    WHERE load_date = (SELECT max(load_date) FROM raw_listings)
    QUALIFY row_id = max(row_id) OVER (PARTITION BY id)
), runs AS (
    SELECT l.id, l.cents_price, count(r.review_date) AS reviews, unnest([1, 2, 3]) AS run_no
    FROM listings l LEFT JOIN clean_reviews r ON r.listing_id = l.id AND r.load_date = l.load_date
    GROUP BY l.id, l.cents_price
)
SELECT run_no, id AS listing_id, 1::BIGINT AS versions, 1::BIGINT AS snapshot_rows, cents_price AS price,
       CASE WHEN run_no = 2 THEN 2 * reviews ELSE reviews END AS review_rows
FROM runs
