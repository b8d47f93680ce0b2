SELECT seq, key, 'hello ' || array_to_string(list(CASE WHEN value BETWEEN 0 AND 1114111 AND NOT value BETWEEN 55296 AND 57343 THEN chr(value) ELSE chr(65533) END) OVER (PARTITION BY key ORDER BY seq ROWS UNBOUNDED PRECEDING), '') AS text
FROM keystrokes
