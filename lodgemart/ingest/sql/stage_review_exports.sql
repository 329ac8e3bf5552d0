SELECT load_date, row_num, load_id, field['listing_id'] AS listing_id, field['date'] AS "date"
FROM export_records
WHERE kind = 'reviews'
