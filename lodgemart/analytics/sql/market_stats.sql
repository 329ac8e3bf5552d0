SELECT neighbourhood, room_type, count(*) AS comparable_count, avg(price) AS market_avg_price,
       median(price::DOUBLE) AS median_price, min(price) AS min_price, max(price) AS max_price
FROM current_prices GROUP BY ALL HAVING comparable_count >= 3
