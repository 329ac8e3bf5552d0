WITH RECURSIVE steps AS (
    SELECT id, load_date, name, latitude, longitude, license,
           row_number() OVER (PARTITION BY id ORDER BY load_date, row_id) AS step
    FROM loadable_rows
), walk AS (
    SELECT id, step, step AS opened_at FROM steps WHERE step = 1
    UNION ALL
    SELECT s.id, s.step,
           CASE WHEN s.name IS NOT DISTINCT FROM o.name
                 AND s.license IS NOT DISTINCT FROM o.license
                 AND coalesce(abs(s.latitude - o.latitude) < 1e-9, s.latitude IS NULL AND o.latitude IS NULL)
                 AND coalesce(abs(s.longitude - o.longitude) < 1e-9, s.longitude IS NULL AND o.longitude IS NULL)
                THEN o.step ELSE s.step END
    FROM walk w
    JOIN steps o ON o.id = w.id AND o.step = w.opened_at
    JOIN steps s ON s.id = w.id AND s.step = w.step + 1
)
SELECT id AS listing_id, (row_number() OVER history)::INT AS version_no, name, latitude, longitude, license,
       load_date + INTERVAL 12 HOUR AS effective_from,
       lead(load_date) OVER history + INTERVAL 12 HOUR AS effective_to,
       lead(load_date) OVER history IS NULL AS is_current
FROM steps JOIN walk USING (id, step)
WHERE step = opened_at
WINDOW history AS (PARTITION BY id ORDER BY step)
