SELECT adobe_date, count(*) AS record_count, avg((delay > 1)::INTEGER) AS late_share,
       list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS days_to_complete,
       max(delay) AS longest_delay_days
FROM (SELECT adobe_date, (loaded_at::DATE - adobe_date)::INTEGER AS delay FROM ${on_demand})
GROUP BY ALL
