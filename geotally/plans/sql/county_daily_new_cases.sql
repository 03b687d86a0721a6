-- Daily increments of the deduplicated county feed per (state, integer county code).
WITH daily AS (
    SELECT state, CAST(county_fips_code AS BIGINT) AS county_fips_code, date,
           CAST(sum(confirmed_cases) AS BIGINT) AS confirmed_cases, CAST(sum(deaths) AS BIGINT) AS deaths
    FROM (SELECT DISTINCT * FROM county_summary)
    GROUP BY 1, 2, 3
)
SELECT state, county_fips_code, date, confirmed_cases, deaths,
       CASE WHEN lag(date) OVER w IS NULL THEN confirmed_cases ELSE confirmed_cases - lag(confirmed_cases) OVER w END AS new_cases,
       CASE WHEN lag(date) OVER w IS NULL THEN deaths ELSE deaths - lag(deaths) OVER w END AS new_deaths
FROM daily
WINDOW w AS (PARTITION BY state, county_fips_code ORDER BY date)
