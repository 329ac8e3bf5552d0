WITH first_rows AS (
    SELECT id, load_date, row_id FROM raw_listings
    WHERE id IS NOT NULL AND host_id IS NOT NULL AND id NOT IN (SELECT listing_id FROM dim_listing)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY load_date, row_id) = 1
)
SELECT id AS listing_id,
       row_number() OVER (ORDER BY load_date, row_id)
           + (SELECT coalesce(max(listing_sk), 0) FROM dim_listing) AS listing_sk,
       load_date AS first_load_date, row_id AS first_row_id
FROM first_rows
