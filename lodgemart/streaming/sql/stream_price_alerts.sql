WITH markets AS (
    SELECT neighbourhood, room_type, avg(price) AS market_average, (sum(price) * 100)::HUGEINT AS total, count(*) AS n
    FROM latest_snapshots WHERE price > 0 GROUP BY ALL HAVING n >= 3
), compared AS (
    SELECT *, (cents_price * 100)::HUGEINT * n - total AS excess
    FROM loadable_rows JOIN markets USING (neighbourhood, room_type) WHERE cents_price > 0
)
SELECT row_id, id, load_date, cents_price AS price, market_average,
       sign(excess) * ((abs(excess) * 100000 // total + 5) // 10) / 100 AS price_difference_pct,
       CASE WHEN excess < 0 THEN 'underpriced' ELSE 'overpriced' END AS recommendation
FROM compared
WHERE abs(price_difference_pct) >= 15
