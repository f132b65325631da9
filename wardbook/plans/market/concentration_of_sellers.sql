-- The shares of each district's largest sellers, month by month.
WITH counts AS (
    SELECT area_v2, CAST(date_trunc('month', list_time) AS DATE) AS list_month, account_id, count(DISTINCT ad_id) AS n
    FROM raw_listings
    WHERE ad_id IS NOT NULL AND account_id IS NOT NULL
    GROUP BY ALL
), shares AS (
    SELECT *, n / sum(n) OVER market AS share, row_number() OVER (market ORDER BY n DESC, account_id) AS place
    FROM counts
    WINDOW market AS (PARTITION BY area_v2, list_month)
)
SELECT area_v2, list_month, count(*) AS sellers, CAST(sum(n) AS BIGINT) AS ads,
    arg_min(account_id, place) AS top_account_id, max(share) AS top_share,
    sum(share) FILTER (place <= 5) AS top_five_share, sum(share * share) AS concentration
FROM shares
GROUP BY ALL
