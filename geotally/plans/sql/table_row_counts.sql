-- Rows of each raw feed and of each modeled table.
SELECT 'mobility_report' AS table_name, count(*) AS row_count FROM mobility_report
UNION ALL SELECT 'case_summary', count(*) FROM case_summary
UNION ALL SELECT 'county_summary', count(*) FROM county_summary
UNION ALL SELECT 'mobility_keyed', count(*) FROM mobility_report
UNION ALL SELECT 'mobility_location', count(*) FROM (
    SELECT DISTINCT country_region_code, sub_region_1, sub_region_2, country_region FROM mobility_report)
UNION ALL SELECT 'mobility_event', count(*) FROM mobility_report
UNION ALL SELECT 'cases_keyed', count(*) FROM case_summary
UNION ALL SELECT 'cases_location_detail', count(*) FROM (
    SELECT DISTINCT province_state, country_region, latitude, longitude, fips, admin2, combined_key FROM case_summary)
UNION ALL SELECT 'cases_location', count(*) FROM (SELECT DISTINCT province_state, country_region FROM case_summary)
UNION ALL SELECT 'cases_us_location', count(*) FROM (
    SELECT DISTINCT province_state FROM case_summary WHERE country_region = 'US')
UNION ALL SELECT 'cases_report', count(*) FROM case_summary
UNION ALL SELECT 'cases_location_clean', count(*) FROM (SELECT DISTINCT province_state, country_region FROM case_summary)
UNION ALL SELECT 'cases_us_location_clean', count(*) FROM (
    SELECT DISTINCT province_state FROM case_summary WHERE country_region = 'US')
UNION ALL SELECT 'county_dim', count(*) FROM (
    SELECT DISTINCT CAST(county_fips_code AS BIGINT), county_name FROM county_summary)
UNION ALL SELECT 'state_dim', count(*) FROM (SELECT DISTINCT CAST(state_fips_code AS BIGINT), state FROM county_summary)
UNION ALL SELECT 'county_report', count(*) FROM county_summary
UNION ALL SELECT 'state_dim_clean', count(*) FROM (
    SELECT DISTINCT CAST(state_fips_code AS BIGINT), state FROM county_summary)
