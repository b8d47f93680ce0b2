WITH v AS (SELECT DISTINCT ON (seq) seq, key, value, ts_ms FROM readings WHERE key IS NOT NULL AND value IS NOT NULL AND ts_ms IS NOT NULL), w AS (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 600001 AS wm_before FROM v),
s AS (SELECT w.*, ts_ms - (((ts_ms % 900000) + 900000) % 900000) - k * 900000 AS window_start FROM w, (VALUES (0), (1), (2), (3)) AS ks(k)),
t AS (SELECT * FROM s WHERE NOT coalesce(window_start + 3599999 <= wm_before, false))
SELECT key, window_start, window_start + 3600000 AS window_end, count(*) AS readings, CAST(sum(value) AS BIGINT) AS total,
       min(value) AS min_value, max(value) AS max_value
FROM t GROUP BY key, window_start
