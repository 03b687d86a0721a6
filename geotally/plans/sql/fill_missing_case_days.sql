-- Every calendar day of each case place's span, carrying the latest earlier report.
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY province_state, country_region, admin2, date
            ORDER BY last_update DESC, confirmed DESC NULLS LAST, deaths DESC NULLS LAST,
                     recovered DESC NULLS LAST, active DESC NULLS LAST, latitude ASC NULLS FIRST,
                     longitude ASC NULLS FIRST, fips ASC NULLS FIRST, combined_key ASC NULLS FIRST) AS rn
        FROM case_summary)
    WHERE rn = 1
), spans AS (
    SELECT province_state, country_region, admin2, min(date) AS first_date, max(date) AS last_date
    FROM latest GROUP BY ALL
), days AS (
    SELECT province_state, country_region, admin2, CAST(unnest(generate_series(first_date, last_date, INTERVAL 1 DAY)) AS DATE) AS date
    FROM spans
)
SELECT d.province_state, d.country_region, d.admin2, d.date,
       (SELECT l.confirmed FROM latest l WHERE l.province_state IS NOT DISTINCT FROM d.province_state
          AND l.country_region IS NOT DISTINCT FROM d.country_region AND l.admin2 IS NOT DISTINCT FROM d.admin2
          AND l.date <= d.date ORDER BY l.date DESC LIMIT 1) AS confirmed,
       (SELECT l.deaths FROM latest l WHERE l.province_state IS NOT DISTINCT FROM d.province_state
          AND l.country_region IS NOT DISTINCT FROM d.country_region AND l.admin2 IS NOT DISTINCT FROM d.admin2
          AND l.date <= d.date ORDER BY l.date DESC LIMIT 1) AS deaths,
       NOT EXISTS (SELECT 1 FROM latest l WHERE l.province_state IS NOT DISTINCT FROM d.province_state
          AND l.country_region IS NOT DISTINCT FROM d.country_region AND l.admin2 IS NOT DISTINCT FROM d.admin2
          AND l.date = d.date) AS filled
FROM days d
