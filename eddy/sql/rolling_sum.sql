SELECT seq, key, value, CAST(sum(value) OVER (PARTITION BY key ORDER BY seq ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running_sum
FROM tallies WHERE key IS NOT NULL
