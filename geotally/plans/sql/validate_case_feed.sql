-- One row per case row and plausibility rule it breaks.
SELECT province_state, country_region, admin2, date, last_update, rule FROM (
    SELECT *, 'negative_count' AS rule FROM case_summary
    WHERE confirmed < 0 OR deaths < 0 OR recovered < 0 OR active < 0
    UNION ALL SELECT *, 'deaths_exceed_confirmed' FROM case_summary WHERE deaths > confirmed
    UNION ALL SELECT *, 'null_country' FROM case_summary WHERE country_region IS NULL
    UNION ALL SELECT *, 'bad_coordinates' FROM case_summary
    WHERE latitude < -90 OR latitude > 90 OR longitude < -180 OR longitude > 180
    UNION ALL SELECT *, 'bad_fips' FROM case_summary WHERE fips IS NOT NULL AND NOT regexp_full_match(fips, '[0-9]{5}')
    UNION ALL SELECT *, 'published_before_date' FROM case_summary WHERE last_update < CAST(date AS TIMESTAMP)
)
