SELECT DISTINCT ON (seq) seq, key, value, ts_ms,
       CASE WHEN key IS NULL THEN 'key' WHEN value IS NULL THEN 'value' ELSE 'ts_ms' END AS reason
FROM readings WHERE key IS NULL OR value IS NULL OR ts_ms IS NULL
