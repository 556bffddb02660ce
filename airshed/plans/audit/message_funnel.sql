-- What became of the messages of each hour.
-- uses: parsed_messages, first_arrivals
SELECT date_trunc('hour', m.broker_ts) AS hour_start, count(*) AS received,
    count(*) FILTER (m.rejection = 'malformed') AS malformed,
    count(*) FILTER (m.rejection = 'bad_time') AS bad_time,
    count(*) FILTER (m.rejection = 'no_value') AS no_value,
    count(*) FILTER (m.rejection IS NULL AND kept.msg_id IS NULL) AS repeated,
    count(kept.msg_id) AS clean
FROM parsed_messages m LEFT JOIN first_arrivals kept ON kept.msg_id = m.msg_id
GROUP BY ALL
