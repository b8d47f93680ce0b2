SELECT seq, 'by2' AS tag, value FROM number_feed WHERE value % 2 = 0
UNION ALL SELECT seq, 'by3', value FROM number_feed WHERE value % 3 = 0
UNION ALL SELECT seq, 'by4', value FROM number_feed WHERE value % 4 = 0
