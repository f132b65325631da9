-- with: due_averages
-- The days on which the stored averages differ from the due ones, with the groups of each kind of fault.
WITH groups AS (
    SELECT list_time, count(s.number_list) AS copies, count(d.number_list) > 0 AS is_due,
        bool_or(s.number_list <> d.number_list
            OR s.average_price IS DISTINCT FROM d.average_price
            OR s.average_price_per_m2 IS DISTINCT FROM d.average_price_per_m2
            OR s.average_size IS DISTINCT FROM d.average_size) AS differs
    FROM due_averages d FULL JOIN stored_analysis s USING (region_v2, area_v2, ward, list_time, category)
    GROUP BY region_v2, area_v2, ward, list_time, category
)
SELECT list_time,
    count(*) FILTER (copies = 0) AS missing_groups,
    count(*) FILTER (NOT is_due) AS extra_groups,
    count(*) FILTER (is_due AND copies > 0 AND differs) AS changed_groups,
    count(*) FILTER (copies > 1) AS repeated_groups
FROM groups
GROUP BY list_time
HAVING missing_groups + extra_groups + changed_groups + repeated_groups > 0
