-- Country names in only one of the cleaned case feed and the mobility feed.
WITH c AS (
    SELECT DISTINCT CASE WHEN country_region = 'US' THEN 'United States' ELSE country_region END AS country_region
    FROM case_summary WHERE country_region IS NOT NULL
), m AS (
    SELECT DISTINCT country_region FROM mobility_report WHERE country_region IS NOT NULL
)
SELECT country_region, 'cases' AS feed FROM c WHERE country_region NOT IN (SELECT country_region FROM m)
UNION ALL
SELECT country_region, 'mobility' AS feed FROM m WHERE country_region NOT IN (SELECT country_region FROM c)
