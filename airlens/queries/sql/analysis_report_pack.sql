-- The ten standard analyses with their numbers of rows.
-- uses: monthly_trend, hourly_pollutant_pattern, top_exceedance_days, top_readings
-- uses: paired_hourly_means, monthly_missing_audit, wind_category_means, day_type_comparison
-- uses: rolling_7day_mean, category_share
SELECT 1 AS report_no, 'monthly_trend' AS report_name, count(*) AS row_count FROM monthly_trend
UNION ALL SELECT 2, 'hourly_pollutant_pattern', count(*) FROM hourly_pollutant_pattern
UNION ALL SELECT 3, 'top_exceedance_days', count(*) FROM top_exceedance_days
UNION ALL SELECT 4, 'top_readings', count(*) FROM top_readings
UNION ALL SELECT 5, 'paired_hourly_means', count(*) FROM paired_hourly_means
UNION ALL SELECT 6, 'monthly_missing_audit', count(*) FROM monthly_missing_audit
UNION ALL SELECT 7, 'wind_category_means', count(*) FROM wind_category_means
UNION ALL SELECT 8, 'day_type_comparison', count(*) FROM day_type_comparison
UNION ALL SELECT 9, 'rolling_7day_mean', count(*) FROM rolling_7day_mean
UNION ALL SELECT 10, 'category_share', count(*) FROM category_share
