-- Rows, distinct rows and repeated rows of each raw feed.
SELECT 'mobility_report' AS table_name, (SELECT count(*) FROM mobility_report) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM mobility_report)) AS distinct_rows,
       (SELECT count(*) FROM mobility_report) - (SELECT count(*) FROM (SELECT DISTINCT * FROM mobility_report)) AS repeated_rows
UNION ALL
SELECT 'case_summary', (SELECT count(*) FROM case_summary), (SELECT count(*) FROM (SELECT DISTINCT * FROM case_summary)),
       (SELECT count(*) FROM case_summary) - (SELECT count(*) FROM (SELECT DISTINCT * FROM case_summary))
UNION ALL
SELECT 'county_summary', (SELECT count(*) FROM county_summary), (SELECT count(*) FROM (SELECT DISTINCT * FROM county_summary)),
       (SELECT count(*) FROM county_summary) - (SELECT count(*) FROM (SELECT DISTINCT * FROM county_summary))
