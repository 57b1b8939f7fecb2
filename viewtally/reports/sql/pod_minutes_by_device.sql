SELECT ${week_start} AS week_start, ad_pod_name,
       coalesce(sum(ad_time_watched) FILTER (devices = 'TV'), 0) / 60 AS tv_minutes,
       coalesce(sum(ad_time_watched) FILTER (devices = 'Mobile'), 0) / 60 AS mobile_minutes,
       coalesce(sum(ad_time_watched) FILTER (devices = 'Web'), 0) / 60 AS web_minutes,
       coalesce(sum(ad_time_watched), 0) / 60 AS total_minutes
FROM fact_history
WHERE account_entitlement = 'Premium'
GROUP BY ALL
