-- How often each station's dust and nitrogen analysers contradict each other, per month.
SELECT station_id, left(ts::TEXT, 7) AS month,
    count(pm25 + pm10) AS dust_checks, count(*) FILTER (pm25 > pm10) AS dust_contradictions,
    count(nitric_oxide + no2 + nox) AS nox_checks,
    count(*) FILTER (abs(nitric_oxide / 1.23 + no2 / 1.88 - nox) > abs(nox) / 4 + 1)
        AS nox_contradictions
FROM measurements GROUP BY ALL
