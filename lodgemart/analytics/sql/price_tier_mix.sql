SELECT load_date, room_type, price_tier, count(*) AS listings,
       count(*) / sum(count(*)) OVER (PARTITION BY load_date, room_type) AS share,
       avg(occupancy_rate) AS mean_occupancy
FROM listing_snapshots GROUP BY load_date, room_type, price_tier
