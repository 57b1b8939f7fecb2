WITH months AS (
    SELECT adobe_tracking_id, date_trunc('month', report_date)::DATE AS month_start,
           first(entitlement ORDER BY report_date DESC, entitlement <> 'Premium', entitlement)
               AS tier
    FROM account_days
    WHERE adobe_tracking_id IS NOT NULL AND entitlement IS NOT NULL
    GROUP BY ALL
)
SELECT months.month_start, months.tier AS from_tier, later.tier AS to_tier,
       count(*) AS account_count
FROM months
LEFT JOIN months AS later
    ON later.adobe_tracking_id = months.adobe_tracking_id
   AND later.month_start = months.month_start + INTERVAL 1 MONTH
WHERE months.month_start < (SELECT max(month_start) FROM months)
GROUP BY ALL
