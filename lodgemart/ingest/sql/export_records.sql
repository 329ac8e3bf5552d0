-- Every record as a map from header name to value, with missing-value markers as null.
SELECT r.kind, r.file_id, r.load_date,
       row_number() OVER (PARTITION BY r.kind, r.load_date ORDER BY r.file_id, r.position) AS row_num,
       strftime(r.load_date, '%Y%m%d') || '_000000' AS load_id,
       map(h.fields, list_transform(
           list_resize(r.fields, len(h.fields)),
           lambda field: CASE WHEN field NOT IN (
               '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>',
               '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN field END)) AS field
FROM export_rows r
JOIN export_rows h ON h.kind = r.kind AND h.file_id = r.file_id AND h.position = 0
WHERE r.position > 0
