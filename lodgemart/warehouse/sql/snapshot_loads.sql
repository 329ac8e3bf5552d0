-- The loads of the snapshot fact, in sequence.
SELECT load_date,
       lag(load_date) OVER (ORDER BY load_date) AS previous_load_date,
       lead(load_date) OVER (ORDER BY load_date) AS next_load_date,
       row_number() OVER (ORDER BY load_date DESC) - 1 AS loads_ago
FROM (SELECT DISTINCT load_date FROM fact_listing_snapshots)
