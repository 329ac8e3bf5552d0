WITH spellings AS (
    SELECT lower(neighbourhood) AS place_name, lower(neighbourhood_group) AS place_group,
           neighbourhood, neighbourhood_group, load_date, min(row_id) AS row_id
    FROM loadable_rows GROUP BY neighbourhood, neighbourhood_group, load_date
), changes AS (
    SELECT * FROM spellings
    WINDOW history AS (PARTITION BY place_name, place_group ORDER BY load_date, row_id)
    QUALIFY lag(row_id) OVER history IS NULL
         OR lag(neighbourhood) OVER history IS DISTINCT FROM neighbourhood
         OR lag(neighbourhood_group) OVER history IS DISTINCT FROM neighbourhood_group
)
SELECT place_name, place_group, (row_number() OVER versions)::INT AS version_no, neighbourhood, neighbourhood_group,
       load_date + INTERVAL 12 HOUR AS effective_from,
       lead(load_date) OVER versions + INTERVAL 12 HOUR AS effective_to,
       lead(load_date) OVER versions IS NULL AS is_current
FROM changes
WINDOW versions AS (PARTITION BY place_name, place_group ORDER BY load_date, row_id)
