WITH known AS (
    SELECT listing_id, min(load_date) AS known_from
    FROM (SELECT id AS listing_id, load_date FROM loadable_rows
          UNION ALL
          SELECT listing_id, '-infinity'::DATE FROM current_listings)
    GROUP BY listing_id
), judged AS (
    SELECT r.*, k.known_from,
           CASE WHEN r.listing_id IS NULL THEN 'missing_listing_id'
                WHEN k.known_from IS NULL OR k.known_from > r.load_date THEN 'unknown_listing'
                WHEN r."date" IS NULL THEN 'missing_date'
                WHEN r.review_date IS NULL THEN 'bad_date' END AS reason
    FROM clean_reviews r LEFT JOIN known k ON k.listing_id = r.listing_id
)
SELECT load_date, listing_id, "date", reason,
       CASE WHEN reason = 'unknown_listing' AND review_date IS NOT NULL THEN known_from END AS retry_load_date
FROM judged WHERE reason IS NOT NULL
