WITH kinds (kind, required, known) AS (
    VALUES ('listings', ['id', 'host_id', 'neighbourhood', 'room_type'],
            ['id', 'name', 'host_id', 'host_name', 'neighbourhood_group', 'neighbourhood', 'latitude', 'longitude',
             'room_type', 'price', 'minimum_nights', 'number_of_reviews', 'last_review', 'reviews_per_month',
             'calculated_host_listings_count', 'availability_365', 'number_of_reviews_ltm', 'license']),
           ('reviews', ['listing_id', 'date'], ['listing_id', 'date'])
), contents AS (
    SELECT kind, file_id, arg_min(fields, position) AS header, max(position) AS records FROM export_rows GROUP BY ALL
), checked AS (
    SELECT *,
           list_transform(coalesce(header, []), lambda field: lower(field)) AS folded,
           list_filter(required, lambda name: NOT list_contains(folded, name)) AS missing
    FROM export_files JOIN kinds USING (kind) LEFT JOIN contents USING (kind, file_id)
)
SELECT kind, file_id, load_date, coalesce(array_to_string(missing, ','), '') AS missing_required,
       len(missing) = 0 AS passed,
       coalesce(len(list_filter(header, lambda field: NOT list_contains(known, field))), 0)::INT AS unknown_columns,
       coalesce(records, 0) AS records, starts_with(content, chr(65279)) AS has_bom
FROM checked
