-- Daily increments of each place's confirmed and deaths.
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY province_state, country_region, admin2, date
            ORDER BY last_update DESC, confirmed DESC NULLS LAST, deaths DESC NULLS LAST,
                     recovered DESC NULLS LAST, active DESC NULLS LAST, latitude ASC NULLS FIRST,
                     longitude ASC NULLS FIRST, fips ASC NULLS FIRST, combined_key ASC NULLS FIRST) AS rn
        FROM case_summary)
    WHERE rn = 1
), new_cases AS (
    SELECT province_state, country_region, admin2, date, confirmed, deaths,
           CASE WHEN lag(date) OVER w IS NULL THEN confirmed ELSE confirmed - lag(confirmed) OVER w END AS new_confirmed,
           CASE WHEN lag(date) OVER w IS NULL THEN deaths ELSE deaths - lag(deaths) OVER w END AS new_deaths
    FROM latest
    WINDOW w AS (PARTITION BY province_state, country_region, admin2 ORDER BY date)
)
SELECT * FROM new_cases
