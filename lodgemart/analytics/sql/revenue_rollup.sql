SELECT (3 - bit_count(GROUPING(neighbourhood_group, neighbourhood, room_type)))::INT AS "level",
       neighbourhood_group, neighbourhood, room_type, count(*) AS listings, count(DISTINCT host_id) AS hosts,
       sum(revenue)::DOUBLE AS revenue, avg(price) FILTER (price > 0) AS mean_price
FROM latest_snapshots
GROUP BY ROLLUP (neighbourhood_group, neighbourhood, room_type)
HAVING count(*) > 0
