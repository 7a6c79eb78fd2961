-- The exports' summaries of the station-days that have none.
-- uses: appended_file_summaries
SELECT * EXCLUDE (file_name) FROM appended_file_summaries
