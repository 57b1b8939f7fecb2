WITH reported AS (
    SELECT adobe_tracking_id, report_date, bool_or(entitlement = 'Premium') AS is_premium
    FROM account_days
    WHERE adobe_tracking_id IS NOT NULL
    GROUP BY ALL
),
missing AS (
    SELECT earlier.adobe_tracking_id, earlier.is_premium AND later.is_premium AS is_premium,
           if(later.report_date - earlier.report_date <= 4, 'skipped', 'absent') AS state,
           unnest(range(earlier.report_date + 1, later.report_date, INTERVAL 1 DAY))::DATE
               AS report_date
    FROM reported AS earlier
    ASOF JOIN reported AS later
        ON later.adobe_tracking_id = earlier.adobe_tracking_id
       AND earlier.report_date < later.report_date
),
accounts AS (
    SELECT report_date, 'reported' AS state, 0 AS lost FROM reported
    UNION ALL
    SELECT report_date, state,
           (SELECT count(*) FROM ${on_demand} AS viewing
            WHERE viewing.adobe_tracking_id = missing.adobe_tracking_id
              AND adobe_date = report_date AND is_premium)
    FROM missing
)
SELECT report_date, count(*) FILTER (state = 'reported') AS reported_accounts,
       count(*) FILTER (state = 'skipped') AS skipped_accounts,
       avg((state = 'skipped')::INTEGER) FILTER (state <> 'absent') AS skipped_share,
       sum(if(state = 'skipped', lost, 0))::BIGINT AS lost_records,
       count(*) FILTER (state = 'absent') AS absent_accounts,
       sum(if(state = 'absent', lost, 0))::BIGINT AS absent_records
FROM accounts
GROUP BY ALL
