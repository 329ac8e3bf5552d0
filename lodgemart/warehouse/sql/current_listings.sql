-- Each listing's current version.
SELECT * FROM dim_listing WHERE is_current QUALIFY listing_sk = max(listing_sk) OVER (PARTITION BY listing_id)
