SELECT ad_pod_name, silver_ad_duration, devices, count(*) AS break_count,
       sum(ad_served) AS ads_served, sum(ad_viewed) AS ads_viewed,
       sum(ad_viewed) / sum(ad_served) AS completion_rate,
       count(*) FILTER (ad_viewed < ad_served) AS cut_short_count,
       count(*) FILTER (ad_viewed > ad_served) AS over_count
FROM fact_history
WHERE ad_served > 0 AND ad_viewed IS NOT NULL
GROUP BY ALL
