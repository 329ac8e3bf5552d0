WITH ranked AS (
    SELECT neighbourhood, host_id, count(*) AS listings, sum(revenue) AS total,
           row_number() OVER (PARTITION BY neighbourhood ORDER BY sum(revenue) DESC, host_id) AS place
    FROM latest_snapshots WHERE host_id IS NOT NULL AND neighbourhood IS NOT NULL
    GROUP BY neighbourhood, host_id
)
SELECT neighbourhood, place::INT AS "position", host_id, host_name, listings, total::DOUBLE AS revenue
FROM ranked LEFT JOIN current_hosts USING (host_id)
WHERE place <= 3
