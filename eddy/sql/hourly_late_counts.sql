WITH v AS (SELECT DISTINCT ON (seq) seq, key, value, ts_ms FROM readings WHERE key IS NOT NULL AND value IS NOT NULL AND ts_ms IS NOT NULL), w AS (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 600001 AS wm_before FROM v), t AS (SELECT *, ts_ms - (((ts_ms % 3600000) + 3600000) % 3600000) AS window_start, coalesce(ts_ms - (((ts_ms % 3600000) + 3600000) % 3600000) + 3599999 <= wm_before, false) AS late FROM w)
SELECT key, window_start, count(*) AS late_readings, CAST(sum(value) AS BIGINT) AS late_total
FROM t WHERE late GROUP BY key, window_start
