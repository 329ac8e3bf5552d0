-- Every staged listing row with what is wrong with it.
SELECT l.*,
       l.id IS NULL OR l.host_id IS NULL OR l.room_type IS NULL AS is_incomplete,
       coalesce(p.checked_price NOT BETWEEN 0 AND 100000, false) AS bad_price,
       coalesce(l.latitude NOT BETWEEN -90 AND 90, false) AS bad_latitude,
       coalesce(l.longitude NOT BETWEEN -180 AND 180, false) AS bad_longitude,
       coalesce(l.availability_365 NOT BETWEEN 0 AND 365, false) AS bad_availability,
       bad_price OR bad_latitude OR bad_longitude OR bad_availability AS is_out_of_range
FROM raw_listings l LEFT JOIN parsed_prices p ON p.price = l.price
