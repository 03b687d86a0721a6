-- Per country and day, places with a row and with a value of each measure, beside all of the country's places.
WITH r AS (
    SELECT country_region, date, {'a': lower(trim(sub_region_1)), 'b': lower(trim(sub_region_2))} AS place,
           COLUMNS('.*_from_baseline')
    FROM mobility_report WHERE country_region IS NOT NULL
)
SELECT c.country_region, d.date, c.places, count(DISTINCT r.place) AS reporting,
       count(DISTINCT r.place) FILTER (retail_and_recreation_percent_change_from_baseline IS NOT NULL) AS retail_and_rec,
       count(DISTINCT r.place) FILTER (grocery_and_pharmacy_percent_change_from_baseline IS NOT NULL) AS grocery_and_pharm,
       count(DISTINCT r.place) FILTER (parks_percent_change_from_baseline IS NOT NULL) AS parks,
       count(DISTINCT r.place) FILTER (transit_stations_percent_change_from_baseline IS NOT NULL) AS transit_stations,
       count(DISTINCT r.place) FILTER (workplaces_percent_change_from_baseline IS NOT NULL) AS workplaces,
       count(DISTINCT r.place) FILTER (residential_percent_change_from_baseline IS NOT NULL) AS residential
FROM (SELECT country_region, count(DISTINCT place) AS places FROM r GROUP BY country_region) c
CROSS JOIN (SELECT DISTINCT date FROM r) d
LEFT JOIN r ON r.country_region = c.country_region AND r.date = d.date
GROUP BY c.country_region, d.date, c.places
