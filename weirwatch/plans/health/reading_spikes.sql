SELECT id AS reading_id, sensor_id, gathered_at, value, median(value) OVER recent AS baseline,
    max(value) OVER recent - min(value) OVER recent AS spread
FROM series
WINDOW recent AS (PARTITION BY sensor_id ORDER BY gathered_at, id ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent = 12 AND abs(value - baseline) > 3 * spread + 0.000001
