-- The network's mean PM2.5 in each clock hour.
SELECT date_trunc('hour', m.ts) AS ts, avg(m.pm25) AS pm25
FROM measurements AS m WHERE m.pm25 IS NOT NULL GROUP BY 1
