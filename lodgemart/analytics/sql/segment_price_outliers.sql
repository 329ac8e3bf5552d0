WITH fenced AS (
    SELECT listing_id, neighbourhood, room_type, price, (price * 100)::DOUBLE AS cents,
           quantile_cont(cents, 0.25) OVER segment AS low, quantile_cont(cents, 0.75) OVER segment AS high
    FROM latest_snapshots
    WHERE price > 0 AND neighbourhood IS NOT NULL AND room_type IS NOT NULL
    WINDOW segment AS (PARTITION BY neighbourhood, room_type)
)
SELECT listing_id, neighbourhood, room_type, price, low / 100 AS q1, high / 100 AS q3,
       CASE WHEN cents < low THEN 'low' ELSE 'high' END AS side
FROM fenced
WHERE cents NOT BETWEEN low - 1.5 * (high - low) AND high + 1.5 * (high - low)
