WITH links AS (
    SELECT a.neighbourhood, a.load_date, count(*) AS matched, geomean(a.price::DOUBLE / b.price) AS link
    FROM listing_snapshots a
    JOIN snapshot_loads l ON l.load_date = a.load_date
    JOIN listing_snapshots b
      ON b.listing_id = a.listing_id AND b.load_date = l.previous_load_date AND b.neighbourhood = a.neighbourhood
    WHERE a.price > 0 AND b.price > 0
    GROUP BY a.neighbourhood, a.load_date
)
SELECT *, 100 * product(link) OVER (PARTITION BY neighbourhood ORDER BY load_date) AS price_index FROM links
