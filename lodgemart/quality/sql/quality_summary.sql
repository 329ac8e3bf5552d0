SELECT load_date,
       (SELECT count(*) FROM raw_listings l WHERE l.load_date = d.load_date) AS total_listings,
       (SELECT count(*) FROM judged_listings l
        WHERE l.load_date = d.load_date
          AND NOT (is_incomplete OR bad_latitude OR bad_longitude OR bad_availability)) AS valid_listings,
       (SELECT count(*) FROM raw_reviews r WHERE r.load_date = d.load_date) AS total_reviews,
       (SELECT count(*) FROM raw_reviews r JOIN raw_listings l ON l.id = r.listing_id AND l.load_date = r.load_date
        WHERE r.load_date = d.load_date AND r."date" IS NOT NULL) AS valid_reviews
FROM (SELECT load_date FROM raw_listings UNION SELECT load_date FROM raw_reviews) d
