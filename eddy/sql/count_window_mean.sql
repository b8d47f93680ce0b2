WITH n AS (SELECT *, (row_number() OVER (PARTITION BY key ORDER BY seq) - 1) // 3 AS window_no FROM tallies WHERE key IS NOT NULL)
SELECT key, CAST(window_no AS BIGINT) AS window_no, avg(value) AS mean FROM n GROUP BY key, window_no HAVING count(*) = 3
