SELECT seq, CAST(value AS BIGINT) * 2 AS value_x2 FROM number_feed
