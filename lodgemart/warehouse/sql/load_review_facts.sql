WITH sent AS (
    SELECT load_date, listing_id, review_date, count(*) AS fact_rows
    FROM clean_reviews WHERE review_date IS NOT NULL GROUP BY ALL
)
SELECT s.load_date, s.listing_id, s.review_date,
       CASE WHEN r.id IS NULL THEN c.name ELSE r.name END AS listing_name, s.fact_rows
FROM sent s
LEFT JOIN current_listings c ON c.listing_id = s.listing_id
LEFT JOIN loadable_rows r ON r.id = s.listing_id AND r.load_date <= s.load_date
WHERE c.listing_id IS NOT NULL OR r.id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY s.load_date, s.listing_id, s.review_date
                           ORDER BY r.load_date DESC, r.row_id DESC) = 1
