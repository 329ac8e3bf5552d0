-- Every CSV row as a list of unquoted fields. Position 0 is the header.
WITH matched AS (
    SELECT kind, file_id, load_date,
           list_filter(
               regexp_extract_all(
                   regexp_replace(content, '^\x{FEFF}', ''),
                   '(?:"(?:[^"]|"")*")?[^,\n]*(?:,(?:"(?:[^"]|"")*")?[^,\n]*)*'),
               lambda line: line NOT IN ('', chr(13))) AS lines
    FROM export_files
), numbered AS (
    SELECT kind, file_id, load_date, unnest(lines) AS line, unnest(range(len(lines))) AS position
    FROM matched
)
SELECT kind, file_id, load_date, position,
       list_transform(
           regexp_extract_all(',' || regexp_replace(line, '\r$', ''), ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda field: CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END) AS fields
FROM numbered
