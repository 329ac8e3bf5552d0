-- Each arriving row with the key of its listing version, found by walking every listing row by row.
WITH RECURSIVE steps AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY arrival) AS step,
           arrival + (SELECT coalesce(max(listing_sk), 0) FROM dim_listing) AS own_sk
    FROM arriving_rows
), walk AS (
    SELECT s.id, 0::BIGINT AS step,
           {'sk': c.listing_sk, 'name': c.name, 'license': c.license, 'lat': c.latitude, 'lon': c.longitude} AS held
    FROM steps s LEFT JOIN current_listings c ON c.listing_id = s.id
    WHERE s.step = 1
    UNION ALL
    SELECT s.id, s.step,
           CASE WHEN w.held.sk IS NOT NULL
                 AND s.name IS NOT DISTINCT FROM w.held.name
                 AND s.license IS NOT DISTINCT FROM w.held.license
                 AND coalesce(abs(s.latitude - w.held.lat) < 1e-9, s.latitude IS NULL AND w.held.lat IS NULL)
                 AND coalesce(abs(s.longitude - w.held.lon) < 1e-9, s.longitude IS NULL AND w.held.lon IS NULL)
                THEN w.held
                ELSE {'sk': s.own_sk, 'name': s.name, 'license': s.license, 'lat': s.latitude, 'lon': s.longitude} END
    FROM walk w JOIN steps s ON s.id = w.id AND s.step = w.step + 1
)
SELECT s.*, w.held.sk AS listing_sk, w.held.sk = s.own_sk AS opens FROM steps s JOIN walk w USING (id, step)
