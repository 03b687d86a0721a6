-- The twelve latest case totals of US states, over the dates and states that the county feed covers.
WITH places AS (
    SELECT DISTINCT coalesce(province_state, '') || country_region AS place, province_state AS label,
           split_part(province_state, ', ', 2) AS code
    FROM case_summary WHERE country_region = 'US'
), named AS (
    SELECT place, CASE WHEN contains(label, ', ') THEN name ELSE label END AS state
    FROM places LEFT JOIN state_codes USING (code)
), covered AS (
    SELECT DISTINCT reports.date, name AS state
    FROM county_summary reports
    JOIN (SELECT DISTINCT state_fips_code::BIGINT AS number, state AS code FROM county_summary) states
      ON reports.state_fips_code::BIGINT = number
    JOIN state_codes USING (code)
)
SELECT date, state, sum(confirmed)::BIGINT AS confirmed, sum(deaths)::BIGINT AS deaths
FROM case_summary
JOIN named ON place = coalesce(province_state, '') || country_region
JOIN covered USING (date, state)
GROUP BY ALL
ORDER BY date DESC, state, confirmed, deaths
LIMIT 12
