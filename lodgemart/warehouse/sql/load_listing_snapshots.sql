WITH upserted AS (
    SELECT listing_sk, load_date, host_id, neighbourhood, room_type, last_review_day AS last_review,
           cents_price AS price, minimum_nights, availability_365
    FROM versioned_rows
    QUALIFY row_id = max(row_id) OVER (PARTITION BY listing_sk, load_date)
), snapshots AS (
    SELECT * FROM upserted
    UNION ALL
    SELECT listing_sk, load_date, host_id, neighbourhood, room_type, last_review,
           price, minimum_nights, availability_365
    FROM resolved_snapshots ANTI JOIN upserted USING (listing_sk, load_date)
    WHERE listing_id IS NOT NULL
)
SELECT v.listing_id, v.version_no, s.* EXCLUDE (listing_sk)
FROM snapshots s JOIN load_dim_listing v ON v.listing_sk = s.listing_sk
