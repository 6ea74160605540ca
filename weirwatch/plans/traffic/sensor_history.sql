WITH entries AS (
    SELECT *, (gateway_id, type_id, name) AS state FROM typed_entries
    QUALIFY position = max(position) OVER (PARTITION BY sensor_id, seq)
), flagged AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY sensor_id ORDER BY seq) AS changed FROM entries
), versions AS (
    SELECT sensor_id, version, gateway_id, type_id, name, min(seq) AS from_seq, min_by(received_at, seq) AS valid_from,
        count(*) AS announcements
    FROM (SELECT *, count(*) FILTER (changed) OVER (PARTITION BY sensor_id ORDER BY seq) AS version FROM flagged)
    GROUP BY ALL
)
SELECT * EXCLUDE (announcements), lead(valid_from) OVER (PARTITION BY sensor_id ORDER BY version) AS valid_to,
    announcements
FROM versions
