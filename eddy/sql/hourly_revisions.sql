WITH v AS (SELECT DISTINCT ON (seq) seq, key, value, ts_ms FROM readings WHERE key IS NOT NULL AND value IS NOT NULL AND ts_ms IS NOT NULL), w AS (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 600001 AS wm_before FROM v), t AS (SELECT *, ts_ms - (((ts_ms % 3600000) + 3600000) % 3600000) AS window_start, coalesce(ts_ms - (((ts_ms % 3600000) + 3600000) % 3600000) + 3599999 <= wm_before, false) AS late FROM w),
p AS (SELECT key, window_start, max(seq) AS seq, NULL::BIGINT AS late_seq, count(*) AS n, sum(value) AS s FROM t WHERE NOT late GROUP BY key, window_start
      UNION ALL SELECT key, window_start, seq, seq, 1, value FROM t WHERE late)
SELECT key, window_start, row_number() OVER w - 1 AS revision, late_seq, CAST(sum(n) OVER w AS BIGINT) AS readings, CAST(sum(s) OVER w AS BIGINT) AS total
FROM p WINDOW w AS (PARTITION BY key, window_start ORDER BY seq ROWS UNBOUNDED PRECEDING)
