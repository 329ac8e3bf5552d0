WITH islands AS (
    SELECT listing_id, load_date, loads_ago + row_number() OVER (PARTITION BY listing_id ORDER BY load_date) AS island
    FROM listing_snapshots JOIN snapshot_loads USING (load_date)
), spells AS (
    SELECT listing_id, min(load_date) AS first_load_date, max(load_date) AS last_load_date, count(*)::INT AS loads
    FROM islands GROUP BY listing_id, island
)
SELECT listing_id, (row_number() OVER (PARTITION BY listing_id ORDER BY first_load_date))::INT AS spell_no,
       first_load_date, last_load_date, loads, next_load_date AS ended_on
FROM spells JOIN snapshot_loads ON load_date = last_load_date
