-- Weekly (Monday-start) mobility means per country, all grains mixed.
SELECT country_region, CAST(date_trunc('week', date) AS DATE) AS week_start,
       avg(retail_and_recreation_percent_change_from_baseline) AS retail_and_rec,
       avg(grocery_and_pharmacy_percent_change_from_baseline) AS grocery_and_pharm,
       avg(parks_percent_change_from_baseline) AS parks,
       avg(transit_stations_percent_change_from_baseline) AS transit_stations,
       avg(workplaces_percent_change_from_baseline) AS workplaces,
       avg(residential_percent_change_from_baseline) AS residential
FROM mobility_report WHERE country_region IS NOT NULL
GROUP BY 1, 2
