WITH rates AS (
    SELECT adobe_tracking_id, account_entitlement, devices,
           60 * sum(ad_time_watched) / sum(num_seconds_played_with_ads) AS rate
    FROM fact_history
    WHERE adobe_tracking_id IS NOT NULL
      AND ad_time_watched + num_seconds_played_with_ads IS NOT NULL
    GROUP BY ALL
    HAVING sum(num_seconds_played_with_ads) > 0
)
SELECT account_entitlement, devices, count(*) AS account_count, quantile_cont(rate, 0.5) AS p50,
       quantile_cont(rate, 0.9) AS p90, quantile_cont(rate, 0.99) AS p99, max(rate) AS max_rate
FROM rates
GROUP BY ALL
