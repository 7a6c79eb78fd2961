-- Which pollutant dominates each city's days, month by month.
-- uses: daily_summary
SELECT state, city, left(summary_date::TEXT, 7) AS month, dominant_poll, count(*) AS station_days,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY state, city, month) AS share_pct
FROM daily_summary JOIN stations USING (station_id) WHERE dominant_poll IS NOT NULL
GROUP BY state, city, month, dominant_poll
