SELECT s.listing_id, s.load_date, s.name, s.license, s.host_id, c.host_name, s.neighbourhood_group, s.neighbourhood,
       s.room_type, s.last_review, s.price,
       CASE WHEN s.price IS NOT NULL THEN s.revenue::DOUBLE END AS estimated_revenue_365,
       s.occupancy_rate, s.price_tier
FROM latest_snapshots s LEFT JOIN current_hosts c ON c.host_id = s.host_id
