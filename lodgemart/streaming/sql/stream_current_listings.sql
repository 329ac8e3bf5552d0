SELECT id AS listing_id, load_date, row_id, host_id, name, neighbourhood, room_type, cents_price AS price,
       availability_365, min(load_date) OVER (PARTITION BY id) AS first_load_date
FROM loadable_rows
QUALIFY row_number() OVER (PARTITION BY id ORDER BY load_date DESC, row_id DESC) = 1
