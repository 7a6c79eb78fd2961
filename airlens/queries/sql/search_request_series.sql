-- Export the series of every submitted search as CSV, and return them as read back.
-- uses: requested_values
SELECT request_id, ts, value AS amount, 1::BIGINT AS readings
FROM requested_values WHERE grain = '15-min raw'
UNION ALL
SELECT request_id, IF(grain = 'Daily avg', ts::DATE, date_trunc('hour', ts)), avg(value), count(*)
FROM requested_values WHERE grain IN ('Hourly avg', 'Daily avg') GROUP BY ALL
