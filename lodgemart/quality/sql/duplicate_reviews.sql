WITH counted AS (
    SELECT load_date, listing_id, "date", count(*) AS copies FROM raw_reviews GROUP BY ALL
)
SELECT *,
       (SELECT count(*) FROM counted o
        WHERE o.load_date <> c.load_date
          AND o.listing_id IS NOT DISTINCT FROM c.listing_id
          AND o."date" IS NOT DISTINCT FROM c."date") AS other_loads
FROM counted c WHERE copies > 1
