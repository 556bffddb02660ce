-- The windows in which a reading's last value differs from its first.
-- uses: valid_copies
WITH both_values AS (
    SELECT *, arg_max(value, reading_id) OVER copies AS last_value
    FROM valid_copies
    WINDOW copies AS (PARTITION BY sensor_id, event_ts, parameter_id)
    QUALIFY reading_id = min(reading_id) OVER copies
)
SELECT sensor_id, parameter_name, units, location_id,
    date_trunc('minute', event_ts) AS window_start, count(*) AS count,
    count(*) FILTER (value <> last_value) AS corrected, avg(value) AS first_avg,
    avg(last_value) AS restated_avg
FROM both_values
GROUP BY ALL
HAVING corrected > 0
