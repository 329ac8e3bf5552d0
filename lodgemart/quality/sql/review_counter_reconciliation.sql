WITH counted AS (
    SELECT s.listing_id,
           s.number_of_reviews AS reported_total, count(r.review_date) AS counted_total,
           s.number_of_reviews_ltm AS reported_ltm, count(*) FILTER (r.review_date > s.load_date - 365) AS counted_ltm,
           s.last_review AS reported_last, max(r.review_date) AS counted_last
    FROM latest_snapshots s
    LEFT JOIN distinct_reviews r ON r.listing_id = s.listing_id AND r.review_date <= s.load_date
    GROUP BY ALL
)
SELECT *, reported_total IS NOT DISTINCT FROM counted_total
          AND reported_ltm IS NOT DISTINCT FROM counted_ltm
          AND reported_last IS NOT DISTINCT FROM counted_last AS agrees
FROM counted
