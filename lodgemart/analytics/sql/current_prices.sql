-- The priced snapshots of the latest load whose listing and neighbourhood versions are current.
SELECT l.listing_id, n.neighbourhood, r.room_type, f.price
FROM fact_listing_snapshots f
JOIN current_listings l ON l.listing_sk = f.listing_sk
JOIN dim_neighbourhood n ON n.neighbourhood_sk = f.neighbourhood_sk
JOIN dim_room_type r ON r.room_type_sk = f.room_type_sk
JOIN snapshot_loads s ON s.load_date = f.load_date
WHERE s.loads_ago = 0 AND n.is_current AND f.price > 0
