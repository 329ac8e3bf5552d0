WITH involved AS (
    SELECT DISTINCT l.load_date, l.previous_load_date, s.listing_id
    FROM snapshot_loads l JOIN listing_snapshots s ON s.load_date IN (l.load_date, l.previous_load_date)
    WHERE l.previous_load_date IS NOT NULL
), moves AS (
    SELECT i.load_date, coalesce(b.price_tier, 'absent') AS from_tier, coalesce(a.price_tier, 'absent') AS to_tier,
           count(*) AS listings
    FROM involved i
    LEFT JOIN listing_snapshots b ON b.listing_id = i.listing_id AND b.load_date = i.previous_load_date
    LEFT JOIN listing_snapshots a ON a.listing_id = i.listing_id AND a.load_date = i.load_date
    GROUP BY ALL
)
SELECT *, listings / sum(listings) OVER (PARTITION BY load_date, from_tier) AS share FROM moves
