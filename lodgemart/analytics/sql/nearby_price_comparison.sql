SELECT s.listing_id, s.price, count(d.other_id) AS comparables,
       CASE WHEN comparables >= 3 THEN avg(d.other_price) END AS nearby_average,
       s.price / nearby_average AS price_ratio
FROM latest_snapshots s
LEFT JOIN listing_distances d ON d.listing_id = s.listing_id AND d.is_comparable AND d.metres <= 500
WHERE s.is_located AND s.price > 0
GROUP BY s.listing_id, s.price
