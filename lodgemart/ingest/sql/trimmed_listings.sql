-- Every staged listing row with trimmed text, its price readings and its last review day.
SELECT l.* EXCLUDE (name, host_name, neighbourhood_group, neighbourhood, room_type, license),
       nullif(nullif(regexp_replace(
           COLUMNS(['name', 'host_name', 'neighbourhood_group', 'neighbourhood', 'room_type', 'license']),
           '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), ''), 'nan'),
       p.price_value, p.cents_price, d.date_value AS last_review_day
FROM raw_listings l
LEFT JOIN parsed_prices p ON p.price = l.price
LEFT JOIN parsed_dates d ON d.date_text = l.last_review
