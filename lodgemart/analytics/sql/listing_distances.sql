-- All ordered pairs of located live listings up to about 2 km apart, each listing with itself too.
SELECT a.listing_id, b.listing_id AS other_id, b.price AS other_price,
       coalesce(a.listing_id <> b.listing_id AND a.room_type = b.room_type
                AND a.price > 0 AND b.price > 0, false) AS is_comparable,
       2 * 6371000 * asin(least(1, sqrt(
           sin(radians(a.latitude - b.latitude) / 2) ^ 2
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
             * sin(radians(a.longitude - b.longitude) / 2) ^ 2))) AS metres
FROM latest_snapshots a
JOIN latest_snapshots b ON b.latitude BETWEEN a.latitude - 0.02 AND a.latitude + 0.02
WHERE a.is_located AND b.is_located AND metres < 2100
