-- The headline row of the overview page.
-- uses: insights, daily_summary
WITH totals AS (
    SELECT count(*) AS row_count, min(ts)::DATE AS first_date, max(ts)::DATE AS last_date,
        avg(pm25) AS avg_pm25, max(pm25) AS peak_pm25
    FROM measurements
), categories AS (
    SELECT count(*) FILTER (aqi_category = 'Good') AS good_days,
        count(*) FILTER (aqi_category = 'Satisfactory') AS satisfactory_days,
        count(*) FILTER (aqi_category = 'Moderate') AS moderate_days,
        count(*) FILTER (aqi_category = 'Poor') AS poor_days,
        count(*) FILTER (aqi_category = 'Very Poor') AS very_poor_days,
        count(*) FILTER (aqi_category = 'Severe') AS severe_days
    FROM daily_summary
)
SELECT totals.*, naaqs_exceed_days, naaqs_exceed_pct, worst_month, worst_month_pm25, best_month,
    best_month_pm25, categories.*
FROM totals POSITIONAL JOIN insights POSITIONAL JOIN categories
