-- Each listing's most recent snapshot, even if it has left the market.
SELECT * FROM listing_snapshots QUALIFY load_date = max(load_date) OVER (PARTITION BY listing_id)
