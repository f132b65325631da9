-- with: distinct_ads
-- The places that a ranking of all ads has.
SELECT row_number() OVER () AS place FROM distinct_ads
