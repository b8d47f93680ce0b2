WITH n AS (SELECT *, (row_number() OVER (PARTITION BY key ORDER BY seq) - 1) // 3 AS window_no FROM keystrokes), g AS (SELECT key, window_no, coalesce(string_agg(CAST(value AS VARCHAR), '' ORDER BY seq) FILTER (WHERE value IS NOT NULL), '') AS piece
           FROM n GROUP BY key, window_no HAVING count(*) = 3)
SELECT key, CAST(window_no AS BIGINT) AS window_no,
       array_to_string(list(piece) OVER (PARTITION BY key ORDER BY window_no ROWS UNBOUNDED PRECEDING), '') AS state FROM g
