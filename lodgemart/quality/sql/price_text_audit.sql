SELECT price, price_value, checked_price,
       CASE WHEN price_value IS NULL THEN 'unreadable'
            WHEN checked_price IS NULL THEN 'cleaning_only'
            ELSE 'rounded' END AS verdict,
       count(*) AS row_count
FROM raw_listings JOIN parsed_prices USING (price)
WHERE checked_price IS NULL OR checked_price::DOUBLE <> price_value
GROUP BY ALL
