-- Nulls, NaNs, blanks and distinct values of every raw column, per category.
WITH cells AS (
    SELECT grp, column_name, column_type,
        if(column_type = 'DOUBLE', regexp_replace(text, '^-(nan|0\.0)$', '\1'), text) AS value
    FROM (SELECT category AS grp, COLUMNS(*)::VARCHAR FROM raw_listings)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (grp))))
    JOIN (DESCRIBE raw_listings) USING (column_name)
)
SELECT grp AS category, column_name, count(*) AS row_count,
    count(*) FILTER (value IS NULL) AS null_count,
    count(*) FILTER (column_type = 'DOUBLE' AND value = 'nan') AS nan_count,
    count(*) FILTER (regexp_full_match(value, '[ \x{A0}\t\r\n]*')) AS blank_count,
    count(DISTINCT value) FILTER (column_type <> 'DOUBLE' OR value <> 'nan') AS distinct_count
FROM cells
GROUP BY ALL
