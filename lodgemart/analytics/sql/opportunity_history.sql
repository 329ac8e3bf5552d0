WITH measured AS (
    SELECT load_date, neighbourhood, count(*) AS supply,
           sum(coalesce(number_of_reviews, 0)) + sum(coalesce(number_of_reviews_ltm, 0)) AS demand
    FROM listing_snapshots WHERE neighbourhood IS NOT NULL GROUP BY ALL
), above_lowest AS (
    SELECT load_date, neighbourhood,
           demand - min(demand) OVER (PARTITION BY load_date) AS d,
           supply - min(supply) OVER (PARTITION BY load_date) AS s
    FROM measured
), scored AS (
    SELECT load_date, neighbourhood,
           round((d * 100 / nullif(max(d) OVER (PARTITION BY load_date), 0)
                  - s * 100 / nullif(max(s) OVER (PARTITION BY load_date), 0))::DECIMAL(18, 11),
                 2)::DOUBLE AS opportunity_score
    FROM above_lowest
), ranked AS (
    SELECT *, CASE WHEN opportunity_score IS NOT NULL
                   THEN rank() OVER (PARTITION BY load_date ORDER BY opportunity_score DESC) END AS ranking
    FROM scored
)
SELECT a.*, b.ranking - a.ranking AS rank_gain
FROM ranked a
JOIN snapshot_loads l ON l.load_date = a.load_date
LEFT JOIN ranked b ON b.neighbourhood = a.neighbourhood AND b.load_date = l.previous_load_date
