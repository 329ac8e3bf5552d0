SELECT listing_id, (row_number() OVER (PARTITION BY listing_id ORDER BY round(metres), other_id))::INT AS "position",
       other_id AS comparable_id, other_price AS comparable_price, round(metres)::INT AS distance_m
FROM listing_distances
WHERE is_comparable AND metres <= 2000
QUALIFY "position" <= 5
