WITH weeks AS (
    SELECT *, coalesce(ad_minutes / nullif(hours, 0), 0) AS ad_minutes_per_hour
    FROM (SELECT ${week_start} AS week_start, lower(content_types) AS content_types, devices,
                 sum(ad_time_watched) / 60 AS ad_minutes, ${hours} AS hours
          FROM fact_history
          WHERE account_entitlement = 'Premium'
          GROUP BY ALL)
)
SELECT weeks.*, earlier.ad_minutes_per_hour AS previous_rate,
       weeks.ad_minutes_per_hour / nullif(earlier.ad_minutes_per_hour, 0) AS rate_ratio
FROM weeks
LEFT JOIN weeks AS earlier
    ON earlier.week_start = weeks.week_start - 7
   AND earlier.content_types IS NOT DISTINCT FROM weeks.content_types
   AND earlier.devices IS NOT DISTINCT FROM weeks.devices
