WITH banded AS (
    SELECT t.load_date, c.price_tier,
           CASE WHEN t.availability_365 > 180 THEN 'many' WHEN t.availability_365 > 0 THEN 'few'
                WHEN t.availability_365 <= 0 THEN 'none' ELSE 'missing' END AS availability,
           CASE WHEN t.number_of_reviews > 10 THEN 'many' WHEN t.number_of_reviews > 0 THEN 'few'
                WHEN t.number_of_reviews <= 0 THEN 'none' ELSE 'missing' END AS reviews,
           CASE WHEN abs(t.latitude) <= 90 AND abs(t.longitude) <= 180 THEN 'located' ELSE 'missing' END AS coordinates,
           CASE WHEN t.neighbourhood IS NULL THEN 'missing' ELSE 'named' END AS neighbourhood,
           coalesce(t.neighbourhood_group, '') AS ward, 'all' AS volume,
           CASE WHEN coordinates = 'located' THEN floor(t.latitude)::INT || '/' || floor(t.longitude)::INT
                ELSE 'missing' END AS area
    FROM trimmed_listings t JOIN clean_listings c USING (row_id)
), steps AS (
    SELECT load_date, lag(load_date) OVER loads AS previous_load_date,
           count(*) AS rows_now, lag(count(*)) OVER loads AS rows_before
    FROM raw_listings GROUP BY load_date
    WINDOW loads AS (ORDER BY load_date)
    QUALIFY previous_load_date IS NOT NULL
), shares AS (
    SELECT s.*, b.feature, b.band,
           count(*) FILTER (b.load_date = s.load_date) / s.rows_now AS now,
           count(*) FILTER (b.load_date < s.load_date) / s.rows_before AS earlier
    FROM steps s
    JOIN (SELECT * FROM banded
          UNPIVOT (band FOR feature
                   IN (volume, price_tier, availability, reviews, coordinates, neighbourhood, ward, area))) b
      ON b.load_date IN (s.load_date, s.previous_load_date)
    GROUP BY s.load_date, s.previous_load_date, s.rows_now, s.rows_before, b.feature, b.band
)
SELECT load_date, previous_load_date, feature, (rows_now - rows_before) * 100 / rows_before AS volume_change_pct,
       sum((now - earlier) * ln(greatest(now, 0.0001) / greatest(earlier, 0.0001))) AS stability_index,
       stability_index >= 0.1 OR (feature = 'volume' AND abs(volume_change_pct) >= 25) AS drifted
FROM shares
GROUP BY load_date, previous_load_date, feature, rows_now, rows_before
