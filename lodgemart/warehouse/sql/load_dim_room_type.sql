WITH seen AS (
    SELECT room_type, min(arrival) AS arrival, count(*) AS raw_rows FROM arriving_rows GROUP BY room_type
)
SELECT room_type,
       coalesce(d.room_type_sk, s.arrival + (SELECT coalesce(max(room_type_sk), 0) FROM dim_room_type)) AS room_type_sk,
       d.room_type_sk IS NULL AS is_new,
       coalesce(s.raw_rows, 0) AS raw_rows
FROM dim_room_type d FULL JOIN seen s USING (room_type)
