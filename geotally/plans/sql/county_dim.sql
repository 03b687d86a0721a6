-- Distinct integer county codes and names.
SELECT DISTINCT CAST(county_fips_code AS BIGINT) AS county_fips_code, county_name FROM county_summary
