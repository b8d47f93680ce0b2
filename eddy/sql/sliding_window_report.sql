WITH v AS (SELECT DISTINCT ON (seq) seq, key, value, ts_ms FROM readings WHERE key IS NOT NULL AND value IS NOT NULL AND ts_ms IS NOT NULL), w AS (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 4 AS wm_after, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 4 AS wm_before FROM v), s AS (SELECT w.*, ts_ms - (((ts_ms % 2) + 2) % 2) - k * 2 AS window_start FROM w, (VALUES (0), (1)) AS ks(k)),
t AS (SELECT * FROM s WHERE NOT coalesce(window_start + 3 <= wm_before, false)),
g AS (SELECT key, window_start, window_start + 4 AS window_end, window_start + 3 AS max_timestamp,
             list(ts_ms ORDER BY seq) AS timestamps, list(value ORDER BY seq) AS values FROM t GROUP BY key, window_start),
adv AS (SELECT DISTINCT wm_after FROM w)
SELECT g.key, g.window_start, g.window_end, g.max_timestamp, coalesce(adv.wm_after, 9223372036854775807) AS fired_watermark, g.timestamps, g.values
FROM g ASOF LEFT JOIN adv ON adv.wm_after >= g.max_timestamp
