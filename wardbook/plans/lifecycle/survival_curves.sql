-- The Kaplan-Meier estimate of time on the market, per category.
WITH ads AS (
    SELECT last(category ORDER BY fetched_at, sighting_id) AS category,
        CAST(max(fetched_at)::DATE - min(fetched_at)::DATE AS INT) AS days_listed,
        (SELECT max(fetched_at)::DATE FROM ad_sightings) - max(fetched_at)::DATE > 14 AS ended
    FROM ad_sightings
    WHERE ad_id IS NOT NULL AND category IS NOT NULL
    GROUP BY ad_id
), steps AS (
    SELECT category, days_listed,
        CAST(sum(count(*)) OVER (PARTITION BY category ORDER BY days_listed DESC) AS BIGINT) AS at_risk,
        count(*) FILTER (ended) AS ended_ads, count(*) FILTER (NOT ended) AS open_ads
    FROM ads
    GROUP BY category, days_listed
)
SELECT *, product(1 - ended_ads / at_risk) OVER (PARTITION BY category ORDER BY days_listed) AS survival FROM steps
