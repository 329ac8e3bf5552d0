SELECT DISTINCT listing_id, review_date FROM clean_reviews WHERE listing_id IS NOT NULL AND review_date IS NOT NULL
