-- with: raw_listings AS raw_rows, pending_rows
-- The ledger after a load of the pending rows.
WITH counts AS (
    SELECT list_time, region_v2, area_v2, count(loaded_at) AS earlier, count(category) AS rows_read,
        count(*) FILTER (list_contains([latitude, longitude], 'NaN'::DOUBLE)) AS rows_dropped
    FROM (FROM warehouse_loads UNION ALL BY NAME FROM pending_rows)
    GROUP BY ALL
)
SELECT list_time, region_v2, area_v2, earlier + least(rows_read, 1) AS entries,
    CASE WHEN rows_read = 0 THEN 'earlier' WHEN earlier = 0 THEN 'loaded' ELSE 'reloaded' END AS load_status,
    rows_read, rows_dropped
FROM counts
