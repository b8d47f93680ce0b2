WITH n AS (SELECT *, (row_number() OVER (PARTITION BY key ORDER BY seq) - 1) // 3 AS window_no FROM tallies WHERE key IS NOT NULL), g AS (SELECT key, window_no FROM n GROUP BY key, window_no HAVING count(*) = 3)
SELECT n.seq, n.key, n.value, CAST(n.window_no AS BIGINT) AS window_no FROM n JOIN g USING (key, window_no)
