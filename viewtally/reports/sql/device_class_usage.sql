SELECT device_name, devices, count(*) AS record_count,
       count(DISTINCT adobe_tracking_id) AS account_count, ${hours} AS hours
FROM ${on_demand}
GROUP BY ALL
