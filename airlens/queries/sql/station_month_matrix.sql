-- Mean daily PM2.5 of stations by months, for a heat map.
-- uses: daily_summary
FROM (
    SELECT station_name, year(summary_date)::INTEGER AS year,
        lower(strftime(summary_date, '%b')) AS month,
        round_even(avg(10 * avg_pm25::DECIMAL(18, 2)), 0) / 10 AS level
    FROM daily_summary JOIN stations USING (station_id) GROUP BY ALL
) PIVOT (max(level) FOR month IN (
    'jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'))
