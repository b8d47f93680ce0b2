WITH u AS (SELECT key, seq, 0 AS side, value AS lv, CAST(NULL AS VARCHAR) AS rv FROM tallies WHERE key IS NOT NULL
           UNION ALL SELECT key, seq, 1, NULL, value FROM tags WHERE key IS NOT NULL),
o AS (SELECT *, row_number() OVER k AS rn, lag(side) OVER k AS pside, lag(seq) OVER k AS pseq,
             lag(lv) OVER k AS plv, lag(rv) OVER k AS prv FROM u WINDOW k AS (PARTITION BY key ORDER BY seq, side)),
a AS (SELECT *, max(CASE WHEN pside IS NULL OR pside = side THEN rn END)
                OVER (PARTITION BY key ORDER BY seq, side ROWS UNBOUNDED PRECEDING) AS anchor FROM o)
SELECT key,
       CASE WHEN side = 0 THEN seq ELSE pseq END AS left_seq,
       CASE WHEN side = 0 THEN pseq ELSE seq END AS right_seq,
       CASE WHEN side = 0 THEN lv ELSE plv END AS left_value,
       CASE WHEN side = 0 THEN prv ELSE rv END AS right_value,
       CAST(CASE WHEN side = 0 THEN lv ELSE plv END AS VARCHAR) || CASE WHEN side = 0 THEN prv ELSE rv END AS joined
FROM a WHERE (rn - anchor) % 2 = 1
