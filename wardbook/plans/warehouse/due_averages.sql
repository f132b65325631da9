-- with: all_daily_averages
-- What the stored averages should be, through their last day.
SELECT * FROM all_daily_averages WHERE list_time <= (SELECT max(list_time) FROM stored_analysis)
