-- Daily case sums per cleaned country; the key text stands in for the place id.
WITH keyed AS (
    SELECT coalesce(province_state, '') || country_region AS id, * FROM case_summary
), loc AS (
    SELECT DISTINCT id, province_state, country_region FROM keyed
), loc_clean AS (
    SELECT id, province_state,
           CASE WHEN country_region = 'US' THEN 'United States' ELSE country_region END AS country_region
    FROM loc
)
SELECT r.date, l.country_region,
       CAST(sum(r.confirmed) AS BIGINT) AS confirmed, CAST(sum(r.deaths) AS BIGINT) AS deaths,
       CAST(sum(r.recovered) AS BIGINT) AS recovered, CAST(sum(r.active) AS BIGINT) AS active
FROM keyed r JOIN loc_clean l ON r.id = l.id
GROUP BY r.date, l.country_region
