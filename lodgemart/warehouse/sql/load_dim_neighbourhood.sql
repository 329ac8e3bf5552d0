SELECT neighbourhood_sk, neighbourhood, neighbourhood_group, effective_from, effective_to, is_current, false AS is_new
FROM dim_neighbourhood
UNION ALL
SELECT min(arrival) + (SELECT coalesce(max(neighbourhood_sk), 0) FROM dim_neighbourhood),
       neighbourhood, neighbourhood_group, min(load_date) + INTERVAL 12 HOUR, NULL, true, true
FROM arriving_rows r
WHERE NOT EXISTS (
    SELECT 1 FROM dim_neighbourhood d
    WHERE d.is_current
      AND d.neighbourhood IS NOT DISTINCT FROM r.neighbourhood
      AND d.neighbourhood_group IS NOT DISTINCT FROM r.neighbourhood_group)
GROUP BY neighbourhood, neighbourhood_group
