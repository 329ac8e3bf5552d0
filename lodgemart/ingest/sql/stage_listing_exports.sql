SELECT load_date, row_num, load_id,
       field['id'] AS id,
       field['name'] AS name,
       field['host_id'] AS host_id,
       field['host_name'] AS host_name,
       field['neighbourhood_group'] AS neighbourhood_group,
       field['neighbourhood'] AS neighbourhood,
       field['latitude'] AS latitude,
       field['longitude'] AS longitude,
       field['room_type'] AS room_type,
       field['price'] AS price,
       field['minimum_nights'] AS minimum_nights,
       field['number_of_reviews'] AS number_of_reviews,
       field['last_review'] AS last_review,
       field['reviews_per_month'] AS reviews_per_month,
       field['calculated_host_listings_count'] AS calculated_host_listings_count,
       field['availability_365'] AS availability_365,
       field['number_of_reviews_ltm'] AS number_of_reviews_ltm,
       field['license'] AS license
FROM export_records
WHERE kind = 'listings'
