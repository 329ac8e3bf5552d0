-- A listing has one review per day.
SELECT DISTINCT listing_id, review_date FROM resolved_reviews
