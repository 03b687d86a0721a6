-- Daily workplace mobility per country and place grain.
SELECT country_region, date,
       CASE WHEN sub_region_1 IS NULL AND sub_region_2 IS NULL THEN 'country'
            WHEN sub_region_2 IS NULL THEN 'province' ELSE 'district' END AS grain,
       count(*) AS rows, avg(workplaces_percent_change_from_baseline) AS workplaces
FROM mobility_report WHERE country_region IS NOT NULL
GROUP BY 1, 2, 3
