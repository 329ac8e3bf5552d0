-- Per listing and load, the snapshot of its highest version.
SELECT * FROM resolved_snapshots
WHERE listing_id IS NOT NULL
QUALIFY listing_sk = max(listing_sk) OVER (PARTITION BY listing_id, load_date)
