WITH steps AS (
    SELECT load_date, lag(load_date) OVER (ORDER BY load_date) AS previous_load_date
    FROM (SELECT DISTINCT load_date FROM raw_listings)
    QUALIFY previous_load_date IS NOT NULL
), kept AS (
    SELECT * FROM trimmed_listings
    WHERE id IS NOT NULL AND host_id IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY load_date, id)
), involved AS (
    SELECT DISTINCT s.*, k.id FROM steps s JOIN kept k ON k.load_date IN (s.load_date, s.previous_load_date)
), compared AS (
    SELECT i.load_date, i.id, i.previous_load_date,
           CASE WHEN b.id IS NULL THEN 'added' WHEN a.id IS NULL THEN 'removed' ELSE 'changed' END AS change,
           concat_ws(',',
               CASE WHEN a.host_id IS DISTINCT FROM b.host_id THEN 'host_id' END,
               CASE WHEN a.name IS DISTINCT FROM b.name THEN 'name' END,
               CASE WHEN a.neighbourhood IS DISTINCT FROM b.neighbourhood THEN 'neighbourhood' END,
               CASE WHEN a.room_type IS DISTINCT FROM b.room_type THEN 'room_type' END,
               CASE WHEN a.price_value IS DISTINCT FROM b.price_value THEN 'price' END,
               CASE WHEN a.availability_365 IS DISTINCT FROM b.availability_365 THEN 'availability_365' END) AS fields
    FROM involved i
    LEFT JOIN kept a ON a.id = i.id AND a.load_date = i.load_date
    LEFT JOIN kept b ON b.id = i.id AND b.load_date = i.previous_load_date
)
SELECT load_date, id, previous_load_date, change, CASE WHEN change = 'changed' THEN fields END AS changed_fields
FROM compared
WHERE change <> 'changed' OR fields <> ''
