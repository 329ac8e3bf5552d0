SELECT listing_id, load_date, price,
       lag(load_date) OVER history AS previous_load_date,
       lag(price) OVER history AS previous_price,
       (price - previous_price)::DECIMAL(13, 2) AS price_change,
       CASE WHEN previous_price > 0 THEN price_change::DOUBLE * 100 / previous_price END AS change_pct
FROM listing_snapshots
WINDOW history AS (PARTITION BY listing_id ORDER BY load_date)
