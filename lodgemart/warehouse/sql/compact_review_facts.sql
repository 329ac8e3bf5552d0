SELECT listing_id, review_date, listing_sk, load_date,
       count(*) OVER (PARTITION BY listing_id, review_date) - 1 AS copies_removed
FROM resolved_reviews
QUALIFY row_number() OVER (PARTITION BY listing_id, review_date ORDER BY load_date, listing_sk) = 1
