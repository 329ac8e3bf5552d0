-- The trimmed listing rows that the warehouse takes.
SELECT * REPLACE (coalesce(room_type, 'Unknown') AS room_type)
FROM trimmed_listings
WHERE id IS NOT NULL AND host_id IS NOT NULL
