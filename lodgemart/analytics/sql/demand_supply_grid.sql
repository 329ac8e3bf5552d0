WITH cells AS (
    SELECT floor(latitude * 128)::INT AS cell_y,
           floor(CASE WHEN longitude = 180 THEN -180 ELSE longitude END * 128)::INT AS cell_x,
           count(*) AS listings, sum(coalesce(number_of_reviews_ltm, 0))::BIGINT AS reviews_ltm
    FROM latest_snapshots WHERE is_located GROUP BY ALL
)
SELECT a.*, sum(b.listings)::BIGINT AS area_listings, sum(b.reviews_ltm)::BIGINT AS area_reviews,
       sum(b.reviews_ltm) / sum(b.listings) AS area_demand
FROM cells a
JOIN cells b ON b.cell_y BETWEEN a.cell_y - 1 AND a.cell_y + 1
WHERE abs(a.cell_x - b.cell_x) IN (0, 1, 360 * 128 - 1)
GROUP BY ALL
