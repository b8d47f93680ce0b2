WITH n AS (SELECT *, (row_number() OVER (PARTITION BY key ORDER BY seq) - 1) // 3 AS window_no FROM tallies WHERE key IS NOT NULL), g AS (SELECT key, window_no, min({'v': value, 'ns': -seq, 's': seq}) FILTER (WHERE value IS NOT NULL) AS m
           FROM n GROUP BY key, window_no HAVING count(*) = 3)
SELECT key, CAST(window_no AS BIGINT) AS window_no, m.s AS min_seq, m.v AS min_value FROM g
