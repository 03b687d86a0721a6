-- Per case place: publication delay of its reports in days (UTC day of last_update minus date).
SELECT province_state, country_region, admin2, count(*) AS reports,
       min(CAST(last_update AS DATE) - date) AS min_lag_days,
       median(CAST(last_update AS DATE) - date) AS median_lag_days,
       max(CAST(last_update AS DATE) - date) AS max_lag_days,
       avg(CASE WHEN CAST(last_update AS DATE) - date > 14 THEN 1.0 ELSE 0.0 END) AS late_share
FROM case_summary
GROUP BY province_state, country_region, admin2
