SELECT a.listing_sk, a.listing_id, b.listing_sk AS previous_sk,
       a.name IS DISTINCT FROM b.name AS name_changed,
       a.license IS DISTINCT FROM b.license AS license_changed,
       CASE WHEN abs(a.latitude) <= 90 AND abs(a.longitude) <= 180 AND abs(b.latitude) <= 90 AND abs(b.longitude) <= 180
            THEN 2 * 6371000 * asin(least(1, sqrt(
                 sin(radians(a.latitude - b.latitude) / 2) ^ 2
                 + cos(radians(a.latitude)) * cos(radians(b.latitude))
                   * sin(radians(a.longitude - b.longitude) / 2) ^ 2)))
       END AS moved_m,
       (a.effective_from::DATE - b.effective_from::DATE)::INT AS previous_days
FROM dim_listing a ASOF JOIN dim_listing b ON a.listing_id = b.listing_id AND a.listing_sk > b.listing_sk
