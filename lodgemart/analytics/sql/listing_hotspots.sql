WITH RECURSIVE near AS (
    SELECT listing_id, other_id FROM listing_distances WHERE metres <= 200
), core AS (
    SELECT listing_id FROM near GROUP BY listing_id HAVING count(*) >= 5
), reached AS (
    SELECT listing_id, listing_id AS origin FROM core
    UNION
    SELECT n.other_id, r.origin
    FROM reached r JOIN near n ON n.listing_id = r.listing_id JOIN core c ON c.listing_id = n.other_id
    WHERE r.origin < n.other_id
), members AS (
    SELECT n.listing_id, min(r.origin) AS hotspot_id
    FROM near n JOIN (SELECT listing_id, min(origin) AS origin FROM reached GROUP BY ALL) r ON r.listing_id = n.other_id
    GROUP BY n.listing_id
)
SELECT listing_id,
       CASE WHEN listing_id IN (SELECT listing_id FROM core) THEN 'core'
            WHEN hotspot_id IS NOT NULL THEN 'border'
            ELSE 'noise' END AS "role",
       hotspot_id, nullif(count(hotspot_id) OVER (PARTITION BY hotspot_id), 0) AS hotspot_size
FROM latest_snapshots LEFT JOIN members USING (listing_id)
WHERE is_located
