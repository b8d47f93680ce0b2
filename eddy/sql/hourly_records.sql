WITH v AS (SELECT DISTINCT ON (seq) seq, key, value, ts_ms FROM readings WHERE key IS NOT NULL AND value IS NOT NULL AND ts_ms IS NOT NULL), w AS (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 600001 AS wm_before FROM v), t AS (SELECT *, ts_ms - (((ts_ms % 3600000) + 3600000) % 3600000) AS window_start, coalesce(ts_ms - (((ts_ms % 3600000) + 3600000) % 3600000) + 3599999 <= wm_before, false) AS late FROM w),
h AS (SELECT key, window_start, CAST(sum(value) AS BIGINT) AS total FROM t WHERE NOT late GROUP BY key, window_start),
b AS (SELECT *, max({'t': total, 's': -window_start}) OVER (PARTITION BY key ORDER BY window_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best FROM h)
SELECT key, window_start, total, -best.s AS best_start, best.t AS best_total, best IS NULL OR total > best.t AS is_record FROM b
