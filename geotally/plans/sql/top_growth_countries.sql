-- The ten countries whose totals grew most over the last seven days of data.
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY province_state, country_region, admin2, date
            ORDER BY last_update DESC, confirmed DESC NULLS LAST, deaths DESC NULLS LAST,
                     recovered DESC NULLS LAST, active DESC NULLS LAST, latitude ASC NULLS FIRST,
                     longitude ASC NULLS FIRST, fips ASC NULLS FIRST, combined_key ASC NULLS FIRST) AS rn
        FROM case_summary)
    WHERE rn = 1
), totals AS (
    SELECT country_region, date, CAST(sum(confirmed) AS BIGINT) AS confirmed,
           CAST(sum(deaths) AS BIGINT) AS deaths
    FROM latest WHERE country_region IS NOT NULL
    GROUP BY country_region, date
), last AS (SELECT max(date) AS d FROM case_summary)
SELECT a.country_region, a.confirmed, a.confirmed - b.confirmed AS growth
FROM totals a JOIN totals b ON a.country_region = b.country_region, last
WHERE a.date = last.d AND b.date = last.d - 7 AND a.confirmed IS NOT NULL AND b.confirmed IS NOT NULL
ORDER BY growth DESC, a.country_region ASC
LIMIT 10
