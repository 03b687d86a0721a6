-- The twelve latest rows of confirmed sums beside workplace and residential means; a
-- country with two codes in the mobility feed has a row for each.  A report counts once per place row that has its key.
WITH case_places AS (
    SELECT coalesce(province_state, '') || country_region AS place,
           CASE country_region WHEN 'US' THEN 'United States' ELSE country_region END AS country
    FROM case_summary
    GROUP BY province_state, country_region
), cases AS (
    SELECT date, country, CAST(sum(confirmed) AS BIGINT) AS confirmed
    FROM case_summary JOIN case_places ON place = coalesce(province_state, '') || country_region
    GROUP BY date, country
), mobility_places AS (
    SELECT coalesce(sub_region_1, '') || coalesce(sub_region_2, '') || country_region AS place,
           country_region_code AS code, country_region AS country
    FROM mobility_report
    GROUP BY country_region_code, sub_region_1, sub_region_2, country_region
), mobility AS (
    SELECT date, country, avg(workplaces_percent_change_from_baseline) AS workplaces,
           avg(residential_percent_change_from_baseline) AS residential
    FROM mobility_report JOIN mobility_places
         ON place = coalesce(sub_region_1, '') || coalesce(sub_region_2, '') || country_region
    GROUP BY date, code, country
)
SELECT date, country AS country_region, confirmed, workplaces, residential
FROM cases JOIN mobility USING (date, country)
ORDER BY date DESC, country NULLS FIRST, confirmed NULLS FIRST, workplaces NULLS FIRST, residential NULLS FIRST
LIMIT 12
