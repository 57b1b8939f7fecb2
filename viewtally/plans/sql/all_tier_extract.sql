WITH viewing AS (
    SELECT *, entitlement AS account_entitlement, DATE '2023-05-13' AS run_day
    FROM ${on_demand}
    LEFT JOIN (SELECT DISTINCT * FROM ${snapshots}) USING (adobe_tracking_id, adobe_date)
    LEFT JOIN ${listed_durations} USING (display_name)
    WHERE adobe_date BETWEEN DATE '2023-05-01' AND DATE '2023-05-12'
)
SELECT facts.* REPLACE (legacy AS content_types)
FROM ${classified_viewing} AS facts JOIN ${spellings} ON modern = content_types
