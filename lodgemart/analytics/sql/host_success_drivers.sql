WITH means AS (
    SELECT CASE WHEN count(*) > 20 THEN '21+' WHEN count(*) > 5 THEN '6-20'
                WHEN count(*) > 1 THEN '2-5' ELSE '1' END AS portfolio,
           avg(revenue) AS revenue, avg(price) AS price, avg(coalesce(number_of_reviews, 0)) AS reviews
    FROM latest_snapshots WHERE price > 0 AND host_id IS NOT NULL GROUP BY host_id
)
SELECT portfolio, count(*) AS hosts, median(revenue) AS median_revenue, avg(reviews) AS mean_reviews,
       nullif(corr(revenue, reviews), 'nan') AS corr_reviews, nullif(corr(revenue, price), 'nan') AS corr_price
FROM means GROUP BY portfolio
