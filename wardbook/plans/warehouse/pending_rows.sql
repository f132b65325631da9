-- The rows of `raw_rows` from the warehouse mark on: all without a mark, none if no row is later.
WITH mark AS (SELECT max(list_time) FROM warehouse_loads)
SELECT * FROM raw_rows
WHERE (FROM mark) IS NULL OR (list_time >= (FROM mark) AND (SELECT max(list_time) FROM raw_rows) > (FROM mark))
