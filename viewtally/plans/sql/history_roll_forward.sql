WITH viewing AS (
    SELECT *, DATE '2023-08-06' AS run_day
    FROM ${premium_viewing} LEFT JOIN ${listed_durations} USING (display_name)
),
merged AS (
    FROM ${classified_viewing}
    UNION ALL BY NAME
    FROM fact_history
    WHERE account_entitlement IS DISTINCT FROM 'Premium'
       OR adobe_date NOT IN (SELECT adobe_date FROM viewing)
)
SELECT adobe_date, account_entitlement, content_types, count(*) AS record_count,
       sum(num_views_started)::BIGINT AS content_start, ${hours} AS hours
FROM merged
GROUP BY ALL
