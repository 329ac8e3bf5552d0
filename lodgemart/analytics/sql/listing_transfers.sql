WITH hosted AS (SELECT * FROM listing_snapshots WHERE host_id IS NOT NULL)
SELECT a.listing_id, a.load_date, a.host_id, a.price,
       b.load_date AS previous_load_date, b.host_id AS previous_host_id, b.price AS previous_price
FROM hosted a ASOF JOIN hosted b ON a.listing_id = b.listing_id AND a.load_date > b.load_date
WHERE a.host_id <> b.host_id
