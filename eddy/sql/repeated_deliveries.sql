SELECT seq, count(*) AS copies FROM readings GROUP BY seq HAVING count(*) > 1
