SELECT seq, value FROM number_feed WHERE value % 2 = 0
UNION ALL
SELECT seq, value FROM number_feed WHERE value % 2 = 0
