WITH dated AS (
    SELECT neighbourhood_group, review_date FROM distinct_reviews JOIN newest_snapshots USING (listing_id)
), slots AS (
    SELECT neighbourhood_group, count(*) AS total, unnest(range(28)) AS slot FROM dated GROUP BY neighbourhood_group
)
SELECT s.neighbourhood_group, (slot // 7 + 1)::INT AS "quarter", (slot % 7 + 1)::INT AS day_of_week,
       slot % 7 >= 5 AS is_weekend, count(review_date) AS reviews, count(review_date) / total AS share
FROM slots s
LEFT JOIN dated d
  ON d.neighbourhood_group IS NOT DISTINCT FROM s.neighbourhood_group
 AND (quarter(review_date) - 1) * 7 + isodow(review_date) - 1 = slot
GROUP BY s.neighbourhood_group, slot, total
