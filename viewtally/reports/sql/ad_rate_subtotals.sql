SELECT *, coalesce(ad_minutes / nullif(hours, 0), 0) AS ad_minutes_per_hour
FROM (SELECT grouping(account_entitlement, devices, content_types, ad_pod_name)::INTEGER
                 AS total_level,
             account_entitlement, devices, content_types, ad_pod_name,
             count(DISTINCT adobe_tracking_id) AS account_count,
             sum(ad_time_watched) / 60 AS ad_minutes, ${hours} AS hours
      FROM (SELECT * REPLACE (lower(content_types) AS content_types) FROM fact_history)
      GROUP BY CUBE (account_entitlement, devices, content_types, ad_pod_name)
      HAVING count(*) > 0)
