SELECT load_date,
       (SELECT count(*) FROM versioned_rows v WHERE v.opens AND v.load_date = l.load_date) AS versions_added,
       (SELECT count(DISTINCT listing_id) FROM load_listing_snapshots s
        WHERE s.load_date = l.load_date) AS snapshot_listings,
       ((SELECT count(*) FROM fact_reviews f WHERE f.load_date = l.load_date)
        + (SELECT coalesce(sum(fact_rows), 0) FROM load_review_facts n
           WHERE n.load_date = l.load_date))::BIGINT AS review_rows
FROM (SELECT load_date FROM raw_listings UNION SELECT load_date FROM raw_reviews) l
