-- Every staged price text with its unrounded value, its value in cents, and validation's reading.
WITH amounts AS (
    SELECT DISTINCT price,
           regexp_replace(regexp_replace(price, '[$,]', '', 'g'), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS amount
    FROM raw_listings
    WHERE price IS NOT NULL
), numbers AS (
    SELECT price,
           CASE WHEN regexp_full_match(amount, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(amount AS DOUBLE)) THEN amount END AS amount
    FROM amounts
)
SELECT price,
       TRY_CAST(amount AS DOUBLE) AS price_value,
       TRY_CAST(amount AS DECIMAL(12, 2)) AS cents_price,
       CASE WHEN amount NOT ILIKE '%e%' THEN TRY_CAST(amount AS DECIMAL(12, 2)) END AS checked_price
FROM numbers
