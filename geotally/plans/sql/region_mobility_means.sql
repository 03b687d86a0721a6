-- Daily mobility means per country among places whose sub_region_1 is Texas, country not returned.
WITH keyed AS (
    SELECT coalesce(sub_region_1, '') || coalesce(sub_region_2, '') || country_region AS id, *
    FROM mobility_report
), loc AS (
    SELECT DISTINCT id, country_region_code, sub_region_1, sub_region_2, country_region FROM keyed
), means AS (
    SELECT e.date, l.country_region,
           avg(e.retail_and_recreation_percent_change_from_baseline) AS retail_and_rec,
           avg(e.grocery_and_pharmacy_percent_change_from_baseline) AS grocery_and_pharm,
           avg(e.parks_percent_change_from_baseline) AS parks,
           avg(e.transit_stations_percent_change_from_baseline) AS transit_stations,
           avg(e.workplaces_percent_change_from_baseline) AS workplaces,
           avg(e.residential_percent_change_from_baseline) AS residential
    FROM keyed e JOIN loc l ON e.id = l.id
    WHERE l.sub_region_1 = 'Texas'
    GROUP BY e.date, l.country_region
)
SELECT date, retail_and_rec, grocery_and_pharm, parks, transit_stations, workplaces, residential
FROM means
