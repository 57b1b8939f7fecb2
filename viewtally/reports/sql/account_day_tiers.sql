SELECT *, count(*) OVER (PARTITION BY adobe_tracking_id, report_date) AS tier_count
FROM (SELECT adobe_tracking_id, report_date, entitlement, count(*) AS copy_count
      FROM account_days
      GROUP BY ALL)
