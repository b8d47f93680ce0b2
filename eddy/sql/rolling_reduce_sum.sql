SELECT seq, key, CAST(sum(value) OVER (PARTITION BY key ORDER BY seq ROWS UNBOUNDED PRECEDING) AS BIGINT) AS reduced
FROM tallies WHERE key IS NOT NULL
