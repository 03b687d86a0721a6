-- One row per county row and rule it breaks.
SELECT county_fips_code, county_name, state, date, rule FROM (
    SELECT *, 'bad_county_code' AS rule FROM county_summary
    WHERE NOT regexp_full_match(county_fips_code, '[0-9]{1,5}')
    UNION ALL SELECT *, 'bad_state_code' FROM county_summary WHERE state NOT IN (SELECT code FROM state_codes)
    UNION ALL SELECT *, 'state_code_mismatch' FROM county_summary
    WHERE regexp_full_match(county_fips_code, '[0-9]{5}') AND substr(county_fips_code, 1, 2) <> state_fips_code
    UNION ALL SELECT *, 'deaths_exceed_confirmed' FROM county_summary WHERE deaths > confirmed_cases
    UNION ALL SELECT *, 'negative_count' FROM county_summary WHERE confirmed_cases < 0 OR deaths < 0
)
