WITH listings AS (
    SELECT neighbourhood, room_type, (cents_price * 100)::HUGEINT AS cents FROM loadable_rows
    WHERE load_date = (SELECT max(load_date) FROM loadable_rows)
    QUALIFY row_id = max(row_id) OVER (PARTITION BY id)
), compared AS (
    SELECT *, count(*) OVER segment AS n, sum(cents) OVER segment AS total
    FROM listings WHERE cents > 0 AND neighbourhood IS NOT NULL
    WINDOW segment AS (PARTITION BY neighbourhood, room_type)
)
-- A difference rounds to 15 percent from 14.995 on.
SELECT neighbourhood, room_type, count(*) AS listings, avg(cents) / 100 AS market_average,
       count(*) FILTER (cents * n * 100000 <= total * 85005) AS underpriced,
       count(*) FILTER (abs(cents * n - total) * 100000 < total * 14995) AS fair,
       count(*) FILTER (cents * n * 100000 >= total * 114995) AS overpriced
FROM compared WHERE n >= 3 GROUP BY neighbourhood, room_type
