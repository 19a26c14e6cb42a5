-- The stream ends with the same history as the batch job.
SELECT * FROM homicide_totals_update
