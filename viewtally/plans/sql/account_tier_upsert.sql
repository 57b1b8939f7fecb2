SELECT adobe_tracking_id,
       first(entitlement ORDER BY report_date DESC, entitlement <> 'Premium', entitlement)
           AS entitlement,
       min(report_date) AS first_date, max(report_date) AS last_date
FROM account_days
WHERE adobe_tracking_id IS NOT NULL AND account_days.entitlement IS NOT NULL
GROUP BY adobe_tracking_id
