-- The raw rows with an ad id and a usable price and size.
SELECT *, price / size / 1e6 AS unit_price, CAST(date_trunc('month', list_time) AS DATE) AS list_month
FROM raw_listings
WHERE ad_id IS NOT NULL AND isfinite(price) AND price > 0 AND isfinite(size) AND size > 0
