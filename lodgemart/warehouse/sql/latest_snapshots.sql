-- The listing snapshots of the latest load.
SELECT * FROM listing_snapshots WHERE load_date = (SELECT max(load_date) FROM fact_listing_snapshots)
