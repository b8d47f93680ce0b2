WITH n AS (SELECT *, (row_number() OVER (PARTITION BY key ORDER BY seq) - 1) // 3 AS window_no FROM tallies WHERE key IS NOT NULL)
SELECT key, CAST(window_no AS BIGINT) AS window_no,
       list_reduce(list(CAST(value AS BIGINT) ORDER BY seq) FILTER (WHERE value IS NOT NULL), lambda a, b: a * b) AS product
FROM n GROUP BY key, window_no HAVING count(*) = 3
