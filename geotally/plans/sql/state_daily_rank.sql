-- US states ranked each day by the county feed's confirmed total.
WITH rows AS (SELECT DISTINCT * FROM county_summary), sums AS (
    SELECT r.date, s.name AS state, CAST(sum(r.confirmed_cases) AS BIGINT) AS confirmed
    FROM rows r JOIN state_codes s ON s.code = r.state
    GROUP BY r.date, s.name
)
SELECT date, state, confirmed, CAST(rank() OVER (PARTITION BY date ORDER BY confirmed DESC) AS INTEGER) AS rank
FROM sums
