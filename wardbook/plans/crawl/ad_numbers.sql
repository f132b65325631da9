-- with: page_elements
-- The main fields of each ad as text, null unless they are JSON numbers, bare or quoted.
SELECT page_id, fetched_at, ad_position,
    nullif(regexp_extract(
        COLUMNS(* EXCLUDE (page_id, fetched_at, ad_position)), '^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$'
    ), '')
FROM (
    SELECT page_id, fetched_at, ad_position, ad ->> '$.ad_id' AS ad_id, ad ->> '$.list_time' AS list_time,
        ad ->> '$.category' AS category, ad ->> '$.area' AS area, ad ->> '$.region' AS region,
        ad ->> '$.region_v2' AS region_v2, ad ->> '$.area_v2' AS area_v2, ad ->> '$.ward' AS ward,
        ad ->> '$.price' AS price, ad ->> '$.price_million_per_m2' AS price_million_per_m2, ad ->> '$.size' AS size,
        ad ->> '$.latitude' AS latitude, ad ->> '$.longitude' AS longitude, ad ->> '$.rooms' AS rooms
    FROM page_elements
    WHERE is_object
)
