SELECT seq, 'x2' AS label, CAST(value AS BIGINT) * 2 AS value FROM number_feed WHERE value % 2 = 0
UNION ALL SELECT seq, 'x100', CAST(value AS BIGINT) * 100 FROM number_feed WHERE value % 2 = 0
