WITH hourly AS (
    SELECT gateway_id, date_trunc('hour', gathered_at) AS hour_start,
        median(value) FILTER (type_id = 1 AND value BETWEEN -40 AND 60) AS temperature,
        median(value) FILTER (type_id = 2 AND value BETWEEN 0 AND 100) AS humidity
    FROM series WHERE gateway_id IS NOT NULL GROUP BY ALL HAVING temperature IS NOT NULL
), fits AS (
    SELECT gateway_id, count(*) AS fitted_hours, regr_slope(humidity, temperature) AS slope,
        regr_intercept(humidity, temperature) AS intercept
    FROM hourly WHERE humidity IS NOT NULL GROUP BY gateway_id
    HAVING count(*) >= 24 AND min(temperature) < max(temperature)
)
SELECT hourly.*, fitted_hours, least(greatest(intercept + slope * temperature, 0), 100) AS estimate
FROM hourly JOIN fits USING (gateway_id)
