SELECT row_id, load_date, id, name, host_id, host_name, neighbourhood_group, neighbourhood, room_type, license,
       availability_365,
       price_value AS price_clean,
       round_even(price_value * coalesce(availability_365, 0) / 365, 2) AS estimated_revenue_365,
       least(greatest(round(1 - coalesce(availability_365, 0) / 365, 4), 0), 1) AS occupancy_rate,
       CASE WHEN price_value IS NULL OR price_value < 0 THEN 'unknown'
            WHEN price_value <= 100 THEN 'budget'
            WHEN price_value <= 200 THEN 'mid'
            WHEN price_value <= 500 THEN 'premium'
            ELSE 'luxury' END AS price_tier
FROM trimmed_listings
