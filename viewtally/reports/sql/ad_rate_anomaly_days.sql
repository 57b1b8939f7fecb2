WITH days AS (
    SELECT adobe_date, devices,
           coalesce(sum(ad_viewed), 0) * 3600 / sum(num_seconds_played_with_ads) AS ads_per_hour
    FROM ${on_demand}
    GROUP BY ALL
    HAVING sum(num_seconds_played_with_ads) > 0
),
compared AS (
    SELECT days.*, count(earlier.adobe_date)::INTEGER AS baseline_days,
           if(count(earlier.adobe_date) >= 7, median(earlier.ads_per_hour), NULL) AS baseline
    FROM days
    LEFT JOIN days AS earlier
        ON earlier.devices = days.devices AND days.adobe_date - earlier.adobe_date BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT *, CASE WHEN baseline IS NULL THEN 'unknown' WHEN ads_per_hour < baseline / 2 THEN 'low'
               WHEN ads_per_hour > 1.5 * baseline THEN 'high' ELSE 'normal' END AS flag
FROM compared
