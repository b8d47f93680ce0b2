SELECT g.seq, g.key, g.value AS tag_value, t.seq AS tally_seq, t.value AS tally_value
FROM (SELECT * FROM tags WHERE key IS NOT NULL) g
ASOF LEFT JOIN (SELECT * FROM tallies WHERE key IS NOT NULL) t ON g.key = t.key AND g.seq >= t.seq
