SELECT r.load_date, r.listing_id, r."date", d.date_value AS review_date
FROM raw_reviews r
LEFT JOIN parsed_dates d ON d.date_text = r."date"
