SELECT row_id, load_date, id, price,
       concat_ws(',',
           CASE WHEN id IS NULL THEN 'missing_id' END,
           CASE WHEN host_id IS NULL THEN 'missing_host_id' END,
           CASE WHEN room_type IS NULL THEN 'missing_room_type' END,
           CASE WHEN bad_price THEN 'price_range' END,
           CASE WHEN bad_latitude THEN 'latitude_range' END,
           CASE WHEN bad_longitude THEN 'longitude_range' END,
           CASE WHEN bad_availability THEN 'availability_range' END) AS reasons
FROM judged_listings
WHERE is_incomplete OR is_out_of_range
