WITH shares AS (
    SELECT host_id, metric,
           coalesce((amount - min(amount) OVER everyone)
                    / nullif(max(amount) OVER everyone - min(amount) OVER everyone, 0), 0) AS share
    FROM (SELECT host_id, COLUMNS(['revenue', 'reviews', 'listings'])::DOUBLE FROM host_portfolios)
    UNPIVOT (amount FOR metric IN (revenue, reviews, listings))
    WINDOW everyone AS (PARTITION BY metric)
), scores AS (
    -- The first cast removes floating-point noise, so that exact halves are rounded up.
    SELECT host_id,
           round(sum(share * CASE metric WHEN 'revenue' THEN 50 WHEN 'reviews' THEN 30 ELSE 20 END)::DECIMAL(18, 11),
                 2) AS score
    FROM shares GROUP BY host_id
)
SELECT host_id, c.host_name, p.listings, p.revenue::DOUBLE AS revenue, p.reviews, s.score::DOUBLE AS performance_score,
       dense_rank() OVER (ORDER BY s.score DESC) AS ranking,
       '{"listings":' || p.listings || ',"revenue":' || p.revenue
           || ',"reviews":' || p.reviews || '}' AS key_metrics_breakdown
FROM host_portfolios p JOIN scores s USING (host_id) LEFT JOIN current_hosts c USING (host_id)
