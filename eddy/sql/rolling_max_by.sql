SELECT seq, key, m.s AS max_seq, m.v AS max_value FROM (
  SELECT seq, key, max(CASE WHEN value IS NOT NULL THEN {'v': value, 'ns': -seq, 's': seq} END)
         OVER (PARTITION BY key ORDER BY seq ROWS UNBOUNDED PRECEDING) AS m
  FROM tallies WHERE key IS NOT NULL)
