-- How many raw rows break each rule, per district and day.
WITH checked AS (
    SELECT area_v2, list_time,
        ad_id IS NULL AS no_ad_id,
        NOT coalesce(isfinite(price) AND price > 0, false) AS bad_price,
        NOT coalesce(isfinite(size) AND size > 0, false) AS bad_size,
        NOT bad_price AND NOT bad_size AND coalesce(isfinite(price_million_per_m2), false)
            AND abs(price_million_per_m2 - price / size / 1e6) > 0.001 + 0.01 * (price / size / 1e6)
            AS unit_price_mismatch,
        NOT coalesce(isfinite(latitude + longitude) AND abs(latitude) <= 90 AND abs(longitude) <= 180
            AND (latitude <> 0 OR longitude <> 0), false)
            AS bad_coordinates,
        NOT EXISTS (FROM ward_info w WHERE w.area_v2 = r.area_v2 AND w.ward = r.ward) AS unknown_ward,
        NOT EXISTS (FROM districts d WHERE d.area_v2 = r.area_v2) AS unknown_district
    FROM raw_listings r
)
SELECT area_v2, list_time, rule_name, count(*) FILTER (broken) AS bad_rows, count(*) AS checked_rows
FROM checked UNPIVOT (broken FOR rule_name IN (COLUMNS(* EXCLUDE (area_v2, list_time))))
GROUP BY ALL
HAVING bad_rows > 0
