-- Runs of unchanged coordinates per case place, as versions with validity dates.
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY province_state, country_region, admin2, date
            ORDER BY last_update DESC, confirmed DESC NULLS LAST, deaths DESC NULLS LAST,
                     recovered DESC NULLS LAST, active DESC NULLS LAST, latitude ASC NULLS FIRST,
                     longitude ASC NULLS FIRST, fips ASC NULLS FIRST, combined_key ASC NULLS FIRST) AS rn
        FROM case_summary)
    WHERE rn = 1
), rows AS (
    SELECT province_state, country_region, admin2, date, latitude, longitude,
           CASE WHEN lag(latitude) OVER w = latitude AND lag(longitude) OVER w = longitude THEN 0 ELSE 1 END AS start
    FROM latest WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    WINDOW w AS (PARTITION BY province_state, country_region, admin2 ORDER BY date)
), numbered AS (
    SELECT *, sum(start) OVER (PARTITION BY province_state, country_region, admin2 ORDER BY date
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version
    FROM rows
)
SELECT province_state, country_region, admin2, first(latitude) AS latitude, first(longitude) AS longitude,
       min(date) AS valid_from, max(date) AS valid_to
FROM numbered GROUP BY province_state, country_region, admin2, version
