SELECT seq, value FROM number_feed WHERE value % 2 = 0
