WITH RECURSIVE titled AS (
    SELECT listing_id, latitude, longitude,
           lower(nullif(nullif(regexp_replace(name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), ''), 'nan')) AS title
    FROM current_listings WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
), links AS (
    SELECT a.listing_id, b.listing_id AS other_id
    FROM titled a JOIN titled b USING (title)
    WHERE 2 * 6371000 * asin(least(1, sqrt(
        sin(radians(a.latitude - b.latitude) / 2) ^ 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
          * sin(radians(a.longitude - b.longitude) / 2) ^ 2))) <= 100
), reached AS (
    SELECT listing_id, listing_id AS origin FROM titled
    UNION
    SELECT l.other_id, r.origin FROM reached r JOIN links l USING (listing_id) WHERE r.origin < l.other_id
)
SELECT listing_id, min(origin) AS property_id, count(*) OVER (PARTITION BY min(origin)) AS listings
FROM reached GROUP BY listing_id
QUALIFY listings >= 2
