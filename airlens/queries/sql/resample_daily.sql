-- The network's mean PM2.5 on each date.
SELECT m.ts::DATE::TIMESTAMP AS ts, avg(m.pm25) AS pm25
FROM measurements AS m WHERE m.pm25 IS NOT NULL GROUP BY 1
