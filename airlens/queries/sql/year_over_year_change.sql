-- Each station's monthly PM2.5 against the same month of the year before.
WITH months AS (
    SELECT station_id, date_trunc('month', ts) AS start, avg(pm25) AS level
    FROM measurements WHERE pm25 IS NOT NULL GROUP BY ALL
)
SELECT this.station_id, left(this.start::TEXT, 7) AS month, this.level AS avg_pm25,
    earlier.level AS prior_pm25,
    100 * (this.level - earlier.level) / nullif(earlier.level, 0) AS change_pct
FROM months AS this
LEFT JOIN months AS earlier
    ON earlier.station_id = this.station_id AND earlier.start = this.start - INTERVAL 1 YEAR
