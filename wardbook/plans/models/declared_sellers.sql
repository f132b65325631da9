-- Each account with its number of ads and whether it says that it is a broker.
SELECT account_id, count(DISTINCT ad_id) AS ads,
    max(company_ad = 'true') FILTER (company_ad IN ('true', 'false')) AS declared_broker
FROM raw_listings
WHERE account_id IS NOT NULL
GROUP BY account_id
