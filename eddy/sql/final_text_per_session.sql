SELECT key, string_agg(CASE WHEN value BETWEEN 0 AND 1114111 AND NOT value BETWEEN 55296 AND 57343 THEN chr(value) ELSE chr(65533) END, '' ORDER BY seq) AS text, count(*) AS keystrokes FROM keystrokes GROUP BY key
