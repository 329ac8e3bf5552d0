WITH listings AS (
    SELECT listing_id, count(*) AS versions, max(listing_sk) FILTER (is_current) AS listing_sk
    FROM load_dim_listing GROUP BY listing_id
), snapshots AS (
    SELECT listing_id, count(*) AS snapshot_rows, max(load_date) AS last_load_date
    FROM load_listing_snapshots GROUP BY listing_id
), reviews AS (
    SELECT listing_id, sum(fact_rows)::BIGINT AS review_rows
    FROM (SELECT listing_id, fact_rows FROM load_review_facts
          UNION ALL
          SELECT listing_id, 1 FROM fact_reviews JOIN dim_listing USING (listing_sk))
    GROUP BY listing_id
)
SELECT l.listing_id, v.name, v.license, l.versions, coalesce(s.snapshot_rows, 0) AS snapshot_rows,
       coalesce(r.review_rows, 0) AS review_rows, s.last_load_date
FROM listings l
LEFT JOIN load_dim_listing v ON v.listing_sk = l.listing_sk
LEFT JOIN snapshots s ON s.listing_id = l.listing_id
LEFT JOIN reviews r ON r.listing_id = l.listing_id
