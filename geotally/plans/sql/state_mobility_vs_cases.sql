-- Per US state and day: mobility means over the state's rows beside the county feed's confirmed sum.
WITH m AS (
    SELECT date, sub_region_1 AS state, avg(workplaces_percent_change_from_baseline) AS workplaces,
           avg(residential_percent_change_from_baseline) AS residential
    FROM mobility_report WHERE country_region_code = 'US' AND sub_region_1 IS NOT NULL
    GROUP BY 1, 2
), sd AS (
    SELECT DISTINCT CAST(state_fips_code AS BIGINT) AS state_fips_code, state FROM county_summary
), sdc AS (
    SELECT s.state_fips_code, sc.name AS state FROM sd s LEFT JOIN state_codes sc ON sc.code = s.state
), u AS (
    SELECT f.date, s.state, CAST(sum(f.confirmed_cases) AS BIGINT) AS confirmed
    FROM county_summary f JOIN sdc s ON CAST(f.state_fips_code AS BIGINT) = s.state_fips_code
    WHERE s.state IS NOT NULL
    GROUP BY f.date, s.state
)
SELECT m.date, m.state, m.workplaces, m.residential, u.confirmed
FROM m JOIN u ON m.date = u.date AND m.state = u.state
