WITH compared AS (
    SELECT listing_id, load_date, price,
           (sum(price) OVER segment * 100)::HUGEINT AS total,
           (price * 100)::HUGEINT * count(*) OVER segment - total AS excess
    FROM listing_snapshots
    WHERE price > 0 AND neighbourhood IS NOT NULL AND room_type IS NOT NULL
    WINDOW segment AS (PARTITION BY load_date, neighbourhood, room_type)
    QUALIFY count(*) OVER segment >= 3
), periods AS (
    SELECT load_date, lead(load_date) OVER (ORDER BY load_date) AS ends
    FROM fact_listing_snapshots GROUP BY load_date
    QUALIFY ends IS NOT NULL
), labelled AS (
    SELECT *,
           CASE WHEN (abs(excess) * 100000 // total + 5) // 10 < 1500 THEN 'fair'
                WHEN excess < 0 THEN 'underpriced' ELSE 'overpriced' END AS recommendation,
           (SELECT count(*) FROM distinct_reviews r
            WHERE r.listing_id = c.listing_id AND r.review_date >= c.load_date AND r.review_date < p.ends) AS reviewed
    FROM compared c JOIN periods p USING (load_date)
)
SELECT a.load_date, recommendation, count(*) AS listings, count(*) FILTER (b.listing_id IS NULL) AS left_market,
       count(*) FILTER (b.price > a.price) AS raised, count(*) FILTER (b.price > 0 AND b.price < a.price) AS lowered,
       geomean(CASE WHEN b.price > 0 THEN b.price / a.price END) AS price_ratio, sum(reviewed)::BIGINT AS reviews
FROM labelled a LEFT JOIN listing_snapshots b ON a.listing_id = b.listing_id AND b.load_date = a.ends
GROUP BY a.load_date, recommendation
