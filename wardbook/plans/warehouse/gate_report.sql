-- with: raw_listings AS raw_rows, pending_rows
SELECT (SELECT max(list_time)::VARCHAR FROM raw_listings) AS raw_mark,
    (SELECT max(list_time)::VARCHAR FROM warehouse_loads) AS warehouse_mark,
    count(*) > 0 AS has_new,
    count(*) AS pending_rows
FROM pending_rows
