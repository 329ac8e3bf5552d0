WITH cells AS (
    SELECT load_date, column_name, cell,
           column_name IN ('name', 'host_name', 'neighbourhood_group', 'neighbourhood', 'room_type', 'price',
                           'last_review', 'license') AS is_text,
           CASE WHEN NOT is_text AND column_name NOT IN ('id', 'host_id') THEN cell::DOUBLE END AS amount
    FROM (SELECT load_date, COLUMNS(* EXCLUDE (row_id, load_date))::VARCHAR FROM raw_listings)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (load_date))))
)
SELECT load_date, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(DISTINCT amount) + count(DISTINCT cell) FILTER (amount IS NULL) AS distinct_count,
       CASE WHEN is_text
            THEN count(*) FILTER (regexp_full_match(cell, '[\s\v\x85\pZ]*(nan)?[\s\v\x85\pZ]*')) END AS blank_count,
       CASE WHEN is_text THEN max(length(cell))::INT END AS max_length,
       min(amount) AS min_value, max(amount) AS max_value
FROM cells GROUP BY load_date, column_name, is_text
