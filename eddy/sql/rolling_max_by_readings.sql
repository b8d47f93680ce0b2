WITH v AS (SELECT DISTINCT ON (seq) seq, key, value, ts_ms FROM readings WHERE key IS NOT NULL AND value IS NOT NULL AND ts_ms IS NOT NULL)
SELECT seq, key, m.s AS max_seq, m.v AS max_value, m.t AS max_ts_ms FROM (
  SELECT seq, key, max({'v': value, 'ns': -seq, 's': seq, 't': ts_ms}) OVER (PARTITION BY key ORDER BY seq ROWS UNBOUNDED PRECEDING) AS m FROM v)
