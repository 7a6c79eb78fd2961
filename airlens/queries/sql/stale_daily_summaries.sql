-- The days whose summary a plain load leaves different from their readings.
-- uses: daily_summary, append_daily_summary, refresh_daily_summary
WITH kept AS (
    FROM daily_summary UNION ALL FROM append_daily_summary
), differing AS (
    SELECT * EXCLUDE (outcome) FROM refresh_daily_summary EXCEPT FROM kept
)
SELECT station_id, summary_date,
    k.readings_count AS stored_readings_count, d.readings_count AS actual_readings_count,
    k.avg_pm25 AS stored_avg_pm25, d.avg_pm25 AS actual_avg_pm25,
    k.aqi_category AS stored_aqi_category, d.aqi_category AS actual_aqi_category
FROM differing AS d LEFT JOIN kept AS k USING (station_id, summary_date)
