-- Distinct integer state codes and two-letter states.
SELECT DISTINCT CAST(state_fips_code AS BIGINT) AS state_fips_code, state FROM county_summary
