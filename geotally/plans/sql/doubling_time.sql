-- Days back to the latest earlier date whose country total was at most half of today's.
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
)
SELECT t.country_region, t.date, t.confirmed,
       CAST(t.date - (SELECT max(e.date) FROM totals e WHERE e.country_region = t.country_region
                        AND e.date < t.date AND 2 * e.confirmed <= t.confirmed) AS INTEGER) AS doubling_days
FROM totals t WHERE t.confirmed > 0
