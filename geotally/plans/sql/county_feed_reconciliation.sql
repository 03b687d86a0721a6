-- Daily confirmed per US county code from the worldwide feed's fips beside the county feed.
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY province_state, country_region, admin2, date
            ORDER BY last_update DESC, confirmed DESC NULLS LAST, deaths DESC NULLS LAST,
                     recovered DESC NULLS LAST, active DESC NULLS LAST, latitude ASC NULLS FIRST,
                     longitude ASC NULLS FIRST, fips ASC NULLS FIRST, combined_key ASC NULLS FIRST) AS rn
        FROM case_summary)
    WHERE rn = 1
), c AS (
    SELECT CAST(regexp_extract(fips, '^([0-9]+)(\.0)?$', 1) AS BIGINT) AS county_fips_code, date,
           CAST(sum(confirmed) AS BIGINT) AS case_confirmed
    FROM latest WHERE country_region = 'US' AND regexp_full_match(fips, '[0-9]+(\.0)?')
    GROUP BY 1, 2
), u AS (
    SELECT CAST(county_fips_code AS BIGINT) AS county_fips_code, date,
           CAST(sum(confirmed_cases) AS BIGINT) AS county_confirmed
    FROM (SELECT DISTINCT * FROM county_summary) GROUP BY 1, 2
)
SELECT coalesce(c.county_fips_code, u.county_fips_code) AS county_fips_code, coalesce(c.date, u.date) AS date,
       c.case_confirmed, u.county_confirmed
FROM c FULL OUTER JOIN u ON c.county_fips_code = u.county_fips_code AND c.date = u.date
