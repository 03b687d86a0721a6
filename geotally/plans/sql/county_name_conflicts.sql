-- Integer county codes carrying two or more distinct names.
SELECT CAST(county_fips_code AS BIGINT) AS county_fips_code, list_sort(list_distinct(list(county_name))) AS names
FROM county_summary
GROUP BY 1
HAVING count(DISTINCT county_name) >= 2
