WITH mentions AS (
    SELECT load_date, last_review_day AS mentioned FROM trimmed_listings
    UNION ALL
    SELECT load_date, review_date FROM clean_reviews
), spans AS (
    SELECT coalesce(min(mentioned), load_date) AS first_day, coalesce(max(mentioned), load_date) AS last_day
    FROM mentions GROUP BY load_date
), covered AS (
    SELECT DISTINCT first_day + unnest(generate_series(0, last_day - first_day))::INT AS full_date FROM spans
), days AS (
    SELECT full_date, date_sk, false AS is_new FROM dim_date
    UNION ALL
    SELECT full_date,
           (SELECT coalesce(max(date_sk), 0) FROM dim_date) + 1 + (full_date - (SELECT min(first_day) FROM spans)),
           true
    FROM covered WHERE full_date NOT IN (SELECT full_date FROM dim_date)
)
SELECT full_date, date_sk, year(full_date)::INT AS "year", month(full_date)::INT AS "month",
       day(full_date)::INT AS "day", quarter(full_date)::INT AS "quarter", isodow(full_date)::INT AS day_of_week,
       isodow(full_date) >= 6 AS is_weekend, is_new
FROM days
