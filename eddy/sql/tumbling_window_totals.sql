WITH v AS (SELECT DISTINCT ON (seq) seq, key, value, ts_ms FROM readings WHERE key IS NOT NULL AND value IS NOT NULL AND ts_ms IS NOT NULL), w AS (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 4 AS wm_after, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 4 AS wm_before FROM v), t AS (SELECT *, ts_ms - (((ts_ms % 5) + 5) % 5) AS window_start FROM w WHERE NOT coalesce(ts_ms - (((ts_ms % 5) + 5) % 5) + 4 <= wm_before, false))
SELECT key, window_start, window_start + 5 AS window_end, count(*) AS readings, CAST(sum(value) AS BIGINT) AS total, sum(value) / count(*) AS mean
FROM t GROUP BY key, window_start
