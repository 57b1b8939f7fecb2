SELECT *, coalesce(ad_units / nullif(hours, 0), 0) AS ads_per_hour
FROM (SELECT date_trunc('hour', event_time) AS hour_start, devices, count(*) AS record_count,
             sum(ad_viewed) AS ad_units, ${hours} AS hours
      FROM ${on_demand}
      WHERE loaded_at <= event_time + INTERVAL 24 HOUR
      GROUP BY ALL)
