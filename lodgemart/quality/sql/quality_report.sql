WITH loads AS (
    SELECT load_date FROM raw_listings UNION SELECT load_date FROM raw_reviews
), findings AS (
    SELECT load_date, unnest(['listings_schema', 'listings_unique_id', 'listings_completeness', 'listings_range',
                              'reviews_schema', 'reviews_unique_listing_date', 'reviews_completeness',
                              'referential_integrity']) AS check_name, 0 AS found
    FROM loads
    UNION ALL
    SELECT load_date, 'listings_unique_id', count(*) - count(DISTINCT id) FROM raw_listings GROUP BY load_date
    UNION ALL
    SELECT load_date, 'listings_completeness', 1 FROM judged_listings WHERE is_incomplete
    UNION ALL
    SELECT load_date, 'listings_range', 1 FROM judged_listings WHERE is_out_of_range
    UNION ALL
    SELECT load_date, 'reviews_unique_listing_date', count(*) - 1
    FROM raw_reviews GROUP BY load_date, listing_id, "date"
    UNION ALL
    SELECT load_date, 'reviews_completeness', 1 FROM raw_reviews WHERE listing_id IS NULL OR "date" IS NULL
    UNION ALL
    SELECT r.load_date, 'referential_integrity', count(DISTINCT r.listing_id)
    FROM raw_reviews r ANTI JOIN raw_listings l ON l.id = r.listing_id AND l.load_date = r.load_date
    GROUP BY r.load_date
)
SELECT load_date, check_name, sum(found)::BIGINT AS failures, sum(found) = 0 AS passed,
       sum(sum(found)) OVER (PARTITION BY load_date) = 0 AS overall_pass
FROM findings GROUP BY load_date, check_name
