-- Every staged date text that names a day.
WITH texts AS (
    SELECT "date" AS date_text FROM raw_reviews UNION SELECT last_review FROM raw_listings
), cores AS (
    SELECT date_text, regexp_replace(date_text, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS core FROM texts
), days AS (
    SELECT date_text,
           TRY_CAST(CASE
               WHEN regexp_full_match(core, '\d{4}-\d\d?-\d\d?([ T]\d\d:\d\d:\d\d)?')
                   THEN regexp_extract(core, '^[\d-]+')
               WHEN regexp_full_match(core, '\d{4}/\d\d?/\d\d?') THEN replace(core, '/', '-')
               WHEN regexp_full_match(core, '\d\d?/\d\d?/\d{4}') THEN regexp_replace(core, '(.*)/(.*)/(.*)', '\3-\1-\2')
           END AS DATE) AS date_value
    FROM cores
)
SELECT * FROM days WHERE year(date_value) BETWEEN 1678 AND 2261
