WITH judged AS (
    SELECT neighbourhood, revenue,
           CASE WHEN regexp_matches(license, '[0-9]') THEN 'licensed'
                WHEN NOT regexp_full_match(license, '[\s\v\x85\pZ]*(nan)?[\s\v\x85\pZ]*') THEN 'self_declared'
                ELSE 'undeclared' END AS status
    FROM latest_snapshots
    WHERE availability_365 > 0 AND (minimum_nights IS NULL OR minimum_nights < 30)
)
SELECT neighbourhood, count(*) AS listings,
       count(*) FILTER (status = 'licensed') AS licensed,
       count(*) FILTER (status = 'self_declared') AS self_declared,
       count(*) FILTER (status = 'undeclared') AS undeclared,
       coalesce(sum(revenue) FILTER (status <> 'licensed'), 0)::DOUBLE AS unlicensed_revenue,
       licensed / listings AS licensed_share
FROM judged GROUP BY neighbourhood
