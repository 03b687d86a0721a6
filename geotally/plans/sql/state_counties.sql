-- County-feed rows of Texas, named through the cleaned state dimension and the county dimension.
WITH sd AS (
    SELECT DISTINCT CAST(state_fips_code AS BIGINT) AS state_fips_code, state FROM county_summary
), sdc AS (
    SELECT s.state_fips_code, sc.name AS state FROM sd s LEFT JOIN state_codes sc ON sc.code = s.state
), cd AS (
    SELECT DISTINCT CAST(county_fips_code AS BIGINT) AS county_fips_code, county_name FROM county_summary
)
SELECT c.date, d.county_name AS county, c.confirmed_cases AS confirmed, c.deaths
FROM county_summary c
JOIN sdc s ON CAST(c.state_fips_code AS BIGINT) = s.state_fips_code
JOIN cd d ON CAST(c.county_fips_code AS BIGINT) = d.county_fips_code
WHERE s.state = 'Texas'
