-- The exports' text cells as typed readings; rows without a readable time are dropped.
-- uses: typed_export_rows
SELECT * FROM typed_export_rows WHERE ts IS NOT NULL
