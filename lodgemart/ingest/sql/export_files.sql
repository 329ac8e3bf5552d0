-- The archived CSV files of both kinds.
SELECT 'listings' AS kind, file_id, load_date, content FROM listing_files
UNION ALL
SELECT 'reviews', file_id, load_date, content FROM review_files
