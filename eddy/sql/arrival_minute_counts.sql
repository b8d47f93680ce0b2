WITH v AS (SELECT DISTINCT ON (seq) * FROM readings WHERE key IS NOT NULL AND value IS NOT NULL AND ts_ms IS NOT NULL)
SELECT key, date_trunc('minute', arrival_ts) AS minute_start, count(*) AS readings, CAST(sum(value) AS BIGINT) AS total
FROM v GROUP BY key, date_trunc('minute', arrival_ts)
