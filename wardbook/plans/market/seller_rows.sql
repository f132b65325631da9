-- Every account's rows in a region, beside those of all accounts there.
SELECT region_v2, account_id, count(*) AS own_rows, sum(count(*)) OVER (PARTITION BY region_v2) AS region_rows
FROM raw_listings
WHERE account_id IS NOT NULL
GROUP BY region_v2, account_id
