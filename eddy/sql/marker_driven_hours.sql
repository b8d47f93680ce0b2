WITH v AS (SELECT DISTINCT ON (seq) seq, key, value, ts_ms FROM readings WHERE key IS NOT NULL AND value IS NOT NULL AND ts_ms IS NOT NULL),
m AS (SELECT *, CASE WHEN key = 'gw-0000' THEN ts_ms END AS mark FROM v),
w AS (SELECT *, max(mark) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 600001 AS wm_before, max(mark) OVER (ORDER BY seq) - 600001 AS wm_after, ts_ms - (((ts_ms % 3600000) + 3600000) % 3600000) AS window_start FROM m),
h AS (SELECT key, window_start, count(*) AS readings, CAST(sum(value) AS BIGINT) AS total FROM w WHERE coalesce(window_start + 3599999 > wm_before, true) GROUP BY key, window_start),
a AS (SELECT wm_after, min(seq) AS closed_by FROM w WHERE wm_after IS NOT NULL GROUP BY wm_after)
SELECT key, window_start, readings, total, (SELECT min(closed_by) FROM a WHERE wm_after >= window_start + 3599999) AS closed_by FROM h
