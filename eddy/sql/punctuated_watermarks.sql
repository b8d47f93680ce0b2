WITH v AS (SELECT DISTINCT ON (seq) seq, key, value, ts_ms FROM readings WHERE key IS NOT NULL AND value IS NOT NULL AND ts_ms IS NOT NULL), w AS (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 4 AS wm_after, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 4 AS wm_before FROM v)
SELECT seq, ts_ms, wm_before, wm_after FROM w
