-- Calendar days strictly inside each mobility place's span without a row.
WITH places AS (
    SELECT country_region_code, country_region, sub_region_1, sub_region_2, min(date) AS f, max(date) AS l
    FROM mobility_report GROUP BY ALL
), days AS (
    SELECT country_region_code, country_region, sub_region_1, sub_region_2,
           CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS missing_date
    FROM places
)
SELECT * FROM days d WHERE NOT EXISTS (
    SELECT 1 FROM mobility_report m
    WHERE m.country_region_code IS NOT DISTINCT FROM d.country_region_code
      AND m.country_region IS NOT DISTINCT FROM d.country_region
      AND m.sub_region_1 IS NOT DISTINCT FROM d.sub_region_1
      AND m.sub_region_2 IS NOT DISTINCT FROM d.sub_region_2
      AND m.date = d.missing_date)
