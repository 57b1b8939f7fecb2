WITH months AS (
    SELECT adobe_tracking_id, date_trunc('month', adobe_date)::DATE AS month_start,
           60 * sum(num_seconds_played_with_ads - num_seconds_played_no_ads)
               / sum(num_seconds_played_with_ads) AS rate
    FROM ${premium_viewing}
    WHERE num_seconds_played_with_ads + num_seconds_played_no_ads IS NOT NULL
    GROUP BY ALL
    HAVING sum(num_seconds_played_with_ads) > 0
),
outcomes AS (
    SELECT month_start, least(greatest(floor(rate), 0), 10)::INTEGER AS rate_band,
           NOT EXISTS (FROM account_days
                       WHERE account_days.adobe_tracking_id = months.adobe_tracking_id
                         AND entitlement = 'Premium'
                         AND date_trunc('month', report_date) = month_start + INTERVAL 1 MONTH)
               AS exits
    FROM months
    WHERE month_start < (SELECT date_trunc('month', max(report_date)) FROM account_days)
)
SELECT month_start, rate_band, count(*) AS account_count, count(*) FILTER (exits) AS exit_count,
       avg(exits::INTEGER) AS exit_rate
FROM outcomes
GROUP BY ALL
