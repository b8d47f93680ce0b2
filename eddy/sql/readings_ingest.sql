SELECT DISTINCT ON (seq) seq, key, value, ts_ms, make_timestamp(ts_ms * 1000) AS event_time, arrival_ts
FROM readings WHERE key IS NOT NULL AND value IS NOT NULL AND ts_ms IS NOT NULL
