-- Each fine-particle reading with the latest humidity of the hour before.
-- uses: pm25_readings
SELECT p.reading_id, p.sensor_id, p.location_id, p.event_ts, p.value AS pm25, h.value AS humidity,
    h.event_ts AS humidity_ts
FROM pm25_readings p
LEFT JOIN (SELECT * FROM measurements WHERE parameter_id = 8 AND value BETWEEN 0 AND 100) h
    ON h.location_id = p.location_id
    AND h.event_ts BETWEEN p.event_ts - INTERVAL 1 HOUR AND p.event_ts
QUALIFY row_number() OVER (PARTITION BY p.reading_id ORDER BY h.event_ts DESC, h.sensor_id) = 1
