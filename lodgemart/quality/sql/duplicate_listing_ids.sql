WITH distinct_rows AS (
    SELECT load_date, id, count(*) AS variants FROM (SELECT DISTINCT * EXCLUDE (row_id) FROM raw_listings) GROUP BY ALL
)
SELECT load_date, id, count(*) AS row_count, variants, variants > 1 AS conflicting,
       min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM raw_listings JOIN distinct_rows USING (load_date, id)
GROUP BY load_date, id, variants
HAVING count(*) > 1
