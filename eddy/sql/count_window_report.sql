WITH n AS (SELECT *, (row_number() OVER (PARTITION BY key ORDER BY seq) - 1) // 3 AS window_no FROM keystrokes), g AS (SELECT key, window_no,
                  CAST(sum(value) AS BIGINT) AS sum,
                  list_reduce(list(CAST(value AS BIGINT) ORDER BY seq) FILTER (WHERE value IS NOT NULL), lambda a, b: a * b) AS product,
                  avg(value) AS mean,
                  list(value ORDER BY seq) AS values,
                  coalesce(string_agg(CAST(value AS VARCHAR), '' ORDER BY seq) FILTER (WHERE value IS NOT NULL), '') AS piece,
                  min({'v': value, 'ns': -seq, 's': seq}) FILTER (WHERE value IS NOT NULL) AS m
           FROM n GROUP BY key, window_no HAVING count(*) = 3)
SELECT key, CAST(window_no AS BIGINT) AS window_no, sum, product, mean, values,
       array_to_string(list(piece) OVER (PARTITION BY key ORDER BY window_no ROWS UNBOUNDED PRECEDING), '') AS state,
       m.s AS min_seq, m.v AS min_value FROM g
