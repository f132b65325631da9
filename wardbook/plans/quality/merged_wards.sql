-- One row per ward of the location table or the ads, named by the former where it can be.
WITH names AS (
    SELECT area_v2, ward, is_stored, nullif(trim(nfc_normalize(ward_name), ' ' || chr(160) || chr(9)), '') AS name,
        count(*) AS n
    FROM (
        SELECT area_v2, ward, ward_name, true AS is_stored FROM ward_info
        UNION ALL
        SELECT area_v2, ward, ward_name, false FROM raw_listings
    )
    WHERE area_v2 IS NOT NULL AND ward IS NOT NULL
    GROUP BY ALL
), wards AS (
    SELECT area_v2, ward, bool_or(is_stored) AS known, min(name) FILTER (is_stored) AS stored_name,
        first(name ORDER BY n DESC, name) FILTER (NOT is_stored AND name IS NOT NULL) AS observed_name,
        CAST(sum(if(is_stored, 0, n)) AS BIGINT) AS raw_rows
    FROM names
    GROUP BY ALL
)
SELECT area_v2, ward, coalesce(stored_name, observed_name) AS ward_name,
    CASE WHEN NOT known THEN 'inserted' WHEN stored_name IS NULL AND observed_name IS NOT NULL THEN 'updated'
        ELSE 'kept' END AS merge_action,
    raw_rows
FROM wards
