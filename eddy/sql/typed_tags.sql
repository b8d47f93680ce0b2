WITH t AS (SELECT *, trim(value, E' \t\r\n') AS code FROM tags),
o AS (SELECT *, CASE WHEN value IS NULL OR code = '' THEN 'rejects' WHEN regexp_full_match(value, 'ref-[0-9a-f]{6}') THEN 'references' WHEN starts_with(value, 'note:') THEN 'notes' ELSE 'codes' END AS output FROM t)
SELECT seq, key, output,
       CASE WHEN output = 'references' THEN CAST('0x' || value[5:] AS BIGINT) END AS number,
       CASE WHEN output = 'notes' THEN list_filter(regexp_split_to_array(value[6:], '[ \t\r\n]+'), lambda w: w <> '') END AS words,
       CASE WHEN output = 'codes' THEN translate(code, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') END AS code
FROM o
