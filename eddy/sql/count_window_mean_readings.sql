WITH v AS (SELECT DISTINCT ON (seq) seq, key, value, ts_ms FROM readings WHERE key IS NOT NULL AND value IS NOT NULL AND ts_ms IS NOT NULL), n AS (SELECT *, (row_number() OVER (PARTITION BY key ORDER BY seq) - 1) // 3 AS window_no FROM v)
SELECT key, CAST(window_no AS BIGINT) AS window_no, min(seq) AS first_seq, max(seq) AS last_seq, avg(value) AS mean
FROM n GROUP BY key, window_no HAVING count(*) = 3
