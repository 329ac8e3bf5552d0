-- Every snapshot row with the attributes of the versions that it names, and its derived measures.
SELECT f.*, l.listing_id, l.name, l.latitude, l.longitude, l.license, h.host_id,
       n.neighbourhood, n.neighbourhood_group, r.room_type, d.full_date AS last_review,
       coalesce(l.latitude BETWEEN -90 AND 90 AND l.longitude BETWEEN -180 AND 180, false) AS is_located,
       CAST(round(coalesce(f.price::DOUBLE * f.availability_365 / 365, 0), 2) AS DECIMAL(24, 2)) AS revenue,
       least(greatest(round(1 - coalesce(f.availability_365, 0) / 365, 4), 0), 1) AS occupancy_rate,
       CASE WHEN f.price IS NULL OR f.price < 0 THEN 'unknown'
            WHEN f.price <= 100 THEN 'budget'
            WHEN f.price <= 200 THEN 'mid'
            WHEN f.price <= 500 THEN 'premium'
            ELSE 'luxury' END AS price_tier
FROM fact_listing_snapshots f
LEFT JOIN dim_listing l ON l.listing_sk = f.listing_sk
LEFT JOIN dim_host h ON h.host_sk = f.host_sk
LEFT JOIN dim_neighbourhood n ON n.neighbourhood_sk = f.neighbourhood_sk
LEFT JOIN dim_room_type r ON r.room_type_sk = f.room_type_sk
LEFT JOIN dim_date d ON d.date_sk = f.last_review_date_sk
