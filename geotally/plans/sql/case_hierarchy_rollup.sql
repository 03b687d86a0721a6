-- County, state and national daily totals of the deduplicated county feed.
WITH rows AS (SELECT DISTINCT * FROM county_summary)
SELECT date, 'county' AS level, state, county_fips_code,
       CAST(sum(confirmed_cases) AS BIGINT) AS confirmed_cases, CAST(sum(deaths) AS BIGINT) AS deaths
FROM rows GROUP BY date, state, county_fips_code
UNION ALL
SELECT date, 'state', state, NULL, CAST(sum(confirmed_cases) AS BIGINT), CAST(sum(deaths) AS BIGINT)
FROM rows GROUP BY date, state
UNION ALL
SELECT date, 'nation', NULL, NULL, CAST(sum(confirmed_cases) AS BIGINT), CAST(sum(deaths) AS BIGINT)
FROM rows GROUP BY date
