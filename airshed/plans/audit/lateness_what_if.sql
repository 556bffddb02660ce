-- The rows and readings that each allowed lateness would lose.
-- uses: valid_copies
WITH choices AS (
    SELECT * FROM (VALUES (5), (15), (60), (360), (1440)) AS l (lateness_minutes),
        (VALUES (false), (true)) AS g (guarded)
), judged AS (
    SELECT *, event_ts + to_minutes(lateness_minutes) <= max(event_ts)
        FILTER (NOT guarded OR event_ts <= broker_ts + INTERVAL 1 HOUR)
        OVER (PARTITION BY lateness_minutes, guarded ORDER BY date_trunc('minute', broker_ts)
            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MINUTE PRECEDING) AS late
    FROM valid_copies, choices
), per_reading AS (
    SELECT lateness_minutes, guarded, count(*) AS copies, count(*) FILTER (late) AS late_copies
    FROM judged
    GROUP BY lateness_minutes, guarded, sensor_id, event_ts, parameter_id
)
SELECT lateness_minutes, guarded, coalesce(sum(copies), 0)::BIGINT AS valid_rows,
    coalesce(sum(late_copies), 0)::BIGINT AS late_rows,
    count(*) FILTER (copies = late_copies) AS lost_readings
FROM choices LEFT JOIN per_reading USING (lateness_minutes, guarded)
GROUP BY lateness_minutes, guarded
