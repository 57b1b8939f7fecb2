WITH records AS (SELECT *, row_number() OVER () AS record FROM ${on_demand}),
matches AS (
    SELECT record, adobe_date, entitlement, report_date IS NULL AS is_unmatched
    FROM records
    LEFT JOIN account_days
        ON account_days.adobe_tracking_id = records.adobe_tracking_id AND report_date = adobe_date
)
SELECT adobe_date, count(DISTINCT record) AS record_count,
       count(*) FILTER (is_unmatched) AS unmatched_rows,
       count(DISTINCT record) FILTER (entitlement = 'Premium') AS premium_rows,
       count(*) FILTER (entitlement = 'Premium') AS legacy_rows,
       count(DISTINCT (record, entitlement)) AS all_tier_rows
FROM matches
GROUP BY ALL
