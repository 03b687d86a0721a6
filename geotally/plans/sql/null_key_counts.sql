-- Keyed rows left without a place id: those with a null country.
SELECT 'mobility_keyed' AS table_name, count(*) FILTER (WHERE country_region IS NULL) AS null_id_count
FROM mobility_report
UNION ALL
SELECT 'cases_keyed', count(*) FILTER (WHERE country_region IS NULL) FROM case_summary
