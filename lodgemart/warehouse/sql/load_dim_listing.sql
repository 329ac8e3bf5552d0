WITH added AS (
    SELECT id AS listing_id, listing_sk, name, latitude, longitude, license,
           load_date + INTERVAL 12 HOUR AS effective_from,
           lead(load_date) OVER (PARTITION BY id ORDER BY listing_sk) + INTERVAL 12 HOUR AS effective_to
    FROM versioned_rows WHERE opens
), closed AS (
    SELECT c.listing_sk, min(a.effective_from) AS closed_at
    FROM current_listings c JOIN added a USING (listing_id) GROUP BY c.listing_sk
), versions AS (
    SELECT d.* REPLACE (coalesce(closed_at, effective_to) AS effective_to,
                        is_current AND closed_at IS NULL AS is_current)
    FROM dim_listing d LEFT JOIN closed c ON c.listing_sk = d.listing_sk
    UNION ALL BY NAME
    SELECT *, effective_to IS NULL AS is_current FROM added
)
SELECT listing_id, (row_number() OVER (PARTITION BY listing_id ORDER BY listing_sk))::INT AS version_no,
       listing_sk, name, latitude, longitude, license, effective_from, effective_to, is_current
FROM versions
