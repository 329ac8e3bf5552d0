WITH compared AS (
    SELECT *, avg(price) OVER segment AS market_average,
           (sum(price) OVER segment * 100)::HUGEINT AS total,
           (price * 100)::HUGEINT * count(*) OVER segment - total AS excess
    FROM current_prices WHERE neighbourhood IS NOT NULL
    WINDOW segment AS (PARTITION BY neighbourhood, room_type)
    QUALIFY count(*) OVER segment >= 3
)
SELECT listing_id, price AS current_price, market_average,
       sign(excess) * ((abs(excess) * 100000 // total + 5) // 10) / 100 AS price_difference_pct,
       CASE WHEN abs(price_difference_pct) < 15 THEN 'fair'
            WHEN excess < 0 THEN 'underpriced'
            ELSE 'overpriced' END AS recommendation
FROM compared
