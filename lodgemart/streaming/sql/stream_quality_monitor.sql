SELECT load_date, count(*) AS total_rows, count(*) FILTER (is_incomplete) AS incomplete,
       count(*) FILTER (is_out_of_range) AS out_of_range,
       count(*) FILTER (is_incomplete OR is_out_of_range) AS quarantined,
       count(id) - count(DISTINCT id) AS repeated_ids
FROM judged_listings GROUP BY load_date
