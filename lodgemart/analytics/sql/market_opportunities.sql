WITH above_lowest AS (
    SELECT neighbourhood,
           total_reviews - (SELECT min(total_reviews) FROM neighbourhood_metrics) AS demand,
           supply_listings - (SELECT min(supply_listings) FROM neighbourhood_metrics) AS supply
    FROM neighbourhood_metrics
), points AS (
    -- The casts remove floating-point noise, so that exact halves and thresholds are judged exactly.
    SELECT neighbourhood,
           (demand * 100 / (SELECT nullif(max(demand), 0) FROM above_lowest))::DECIMAL(18, 11) AS d,
           (supply * 100 / (SELECT nullif(max(supply), 0) FROM above_lowest))::DECIMAL(18, 11) AS s
    FROM above_lowest
)
SELECT neighbourhood, round(d, 2)::DOUBLE AS demand_score, round(s, 2)::DOUBLE AS supply_score,
       round(d - s, 2)::DOUBLE AS opportunity_score,
       CASE WHEN d > 60 AND s < 40 THEN 'Expand supply - high demand, room to grow'
            WHEN d > 50 AND s < 50 THEN 'Consider adding listings'
            WHEN d < 30 AND s > 70 THEN 'Saturated - differentiate or avoid'
            ELSE 'Monitor - balanced market' END AS recommended_action
FROM points
