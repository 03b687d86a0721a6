-- Daily confirmed per US state from the worldwide feed (split labels) beside the county feed
-- (cleaned state dimension); a pair on one side only gets a null on the other.
WITH ck AS (
    SELECT coalesce(province_state, '') || country_region AS id, * FROM case_summary
), us AS (
    SELECT DISTINCT id, province_state FROM ck WHERE country_region = 'US'
), us_parts AS (
    SELECT id, province_state, string_split(province_state, ', ') AS parts FROM us
), us_clean AS (
    SELECT p.id, CASE WHEN len(p.parts) > 1 THEN sc.name ELSE p.province_state END AS state
    FROM us_parts p
    LEFT JOIN state_codes sc ON len(p.parts) > 1 AND sc.code = p.parts[2]
), c AS (
    SELECT r.date, l.state, CAST(sum(r.confirmed) AS BIGINT) AS cases_confirmed
    FROM ck r JOIN us_clean l ON r.id = l.id WHERE l.state IS NOT NULL
    GROUP BY r.date, l.state
), sd AS (
    SELECT DISTINCT CAST(state_fips_code AS BIGINT) AS state_fips_code, state FROM county_summary
), sdc AS (
    SELECT s.state_fips_code, sc.name AS state FROM sd s LEFT JOIN state_codes sc ON sc.code = s.state
), u AS (
    SELECT f.date, s.state, CAST(sum(f.confirmed_cases) AS BIGINT) AS county_confirmed
    FROM county_summary f JOIN sdc s ON CAST(f.state_fips_code AS BIGINT) = s.state_fips_code
    WHERE s.state IS NOT NULL
    GROUP BY f.date, s.state
)
SELECT coalesce(c.date, u.date) AS date, coalesce(c.state, u.state) AS state, c.cases_confirmed,
       u.county_confirmed, c.cases_confirmed - u.county_confirmed AS difference
FROM c FULL OUTER JOIN u ON c.date = u.date AND c.state = u.state
