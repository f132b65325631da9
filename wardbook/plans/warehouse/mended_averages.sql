-- with: due_averages, stale_days
SELECT *, list_time IN (SELECT list_time FROM stale_days) AS day_rewritten FROM due_averages
