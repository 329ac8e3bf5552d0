WITH compared AS (
    SELECT listing_id, load_date, loads_ago,
           (sum(price) OVER segment * 100)::HUGEINT AS total,
           (price * 100)::HUGEINT * count(*) OVER segment - total AS excess
    FROM listing_snapshots JOIN snapshot_loads USING (load_date)
    WHERE price > 0 AND neighbourhood IS NOT NULL AND room_type IS NOT NULL
    WINDOW segment AS (PARTITION BY load_date, neighbourhood, room_type)
    QUALIFY count(*) OVER segment >= 3
), labelled AS (
    SELECT *, sign(excess) * ((abs(excess) * 100000 // total + 5) // 10) / 100 AS difference,
           CASE WHEN excess < 0 THEN 'underpriced' ELSE 'overpriced' END AS recommendation
    FROM compared WHERE abs(difference) >= 15
)
SELECT listing_id, recommendation, count(*)::INT AS loads, min(load_date) AS since_load_date,
       arg_max(difference, load_date) AS price_difference_pct
FROM labelled a
WHERE loads_ago = (SELECT count(*) FROM labelled b
                   WHERE b.listing_id = a.listing_id AND b.recommendation = a.recommendation
                     AND b.load_date > a.load_date)
GROUP BY listing_id, recommendation
HAVING count(*) >= 3
