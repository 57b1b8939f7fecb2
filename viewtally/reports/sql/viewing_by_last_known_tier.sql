WITH known AS (
    SELECT adobe_tracking_id, report_date,
           first(entitlement ORDER BY entitlement <> 'Premium', entitlement) AS entitlement
    FROM account_days
    WHERE account_days.entitlement IS NOT NULL
    GROUP BY ALL
)
SELECT adobe_date, entitlement,
       CASE WHEN report_date = adobe_date THEN 'same_day'
            WHEN report_date < adobe_date THEN 'carried' ELSE 'none' END AS match_kind,
       count(*) AS record_count, ${hours} AS hours
FROM ${on_demand} AS viewing
ASOF LEFT JOIN known
    ON known.adobe_tracking_id = viewing.adobe_tracking_id AND adobe_date >= report_date
GROUP BY ALL
