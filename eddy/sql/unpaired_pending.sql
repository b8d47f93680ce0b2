WITH u AS (SELECT key, seq, 0 AS side, value AS lv, CAST(NULL AS VARCHAR) AS rv FROM tallies WHERE key IS NOT NULL
           UNION ALL SELECT key, seq, 1, NULL, value FROM tags WHERE key IS NOT NULL),
o AS (SELECT *, row_number() OVER k AS rn, count(*) OVER (PARTITION BY key) AS n, lag(side) OVER k AS pside
      FROM u WINDOW k AS (PARTITION BY key ORDER BY seq, side)),
a AS (SELECT *, max(CASE WHEN pside IS NULL OR pside = side THEN rn END)
                OVER (PARTITION BY key ORDER BY seq, side ROWS UNBOUNDED PRECEDING) AS anchor FROM o)
SELECT key, CASE WHEN side = 0 THEN 'left' ELSE 'right' END AS side, seq, lv AS left_value, rv AS right_value
FROM a WHERE rn = n AND (rn - anchor) % 2 = 0
