-- Mobility country names found under two or more distinct codes.
SELECT country_region, list_sort(list_distinct(list(country_region_code))) AS codes, count(*) AS rows
FROM mobility_report WHERE country_region IS NOT NULL
GROUP BY country_region
HAVING count(DISTINCT country_region_code) >= 2
