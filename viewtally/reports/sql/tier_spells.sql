WITH days AS (
    SELECT *, lag(report_date) OVER in_order IS DISTINCT FROM report_date - 1 AS opens
    FROM (SELECT DISTINCT adobe_tracking_id, entitlement, report_date FROM account_days)
    WHERE adobe_tracking_id IS NOT NULL AND entitlement IS NOT NULL
    WINDOW in_order AS (PARTITION BY adobe_tracking_id, entitlement ORDER BY report_date)
)
SELECT adobe_tracking_id, entitlement, valid_from, max(report_date) AS valid_to,
       count(*)::INTEGER AS day_count
FROM (SELECT *, max(report_date) FILTER (opens)
                OVER (PARTITION BY adobe_tracking_id, entitlement ORDER BY report_date)
                AS valid_from
      FROM days)
GROUP BY ALL
