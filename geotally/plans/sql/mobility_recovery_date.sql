-- First date from 2020-04-01 closing seven consecutive days of country-level
-- workplace mobility at or above -10.
WITH daily AS (
    SELECT country_region, date, avg(workplaces_percent_change_from_baseline) AS v
    FROM mobility_report
    WHERE sub_region_1 IS NULL AND sub_region_2 IS NULL AND country_region IS NOT NULL
    GROUP BY 1, 2
), ok AS (
    SELECT d.country_region, d.date,
           (SELECT count(*) FROM daily e WHERE e.country_region = d.country_region
              AND e.date BETWEEN d.date - 6 AND d.date AND e.v >= -10) = 7 AS good
    FROM daily d
)
SELECT country_region, min(CASE WHEN good AND date >= DATE '2020-04-01' THEN date END) AS recovery_date
FROM ok GROUP BY country_region
