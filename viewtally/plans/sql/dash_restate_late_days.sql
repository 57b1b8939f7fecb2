WITH restated AS (
    SELECT adobe_date FROM ${on_demand} WHERE loaded_at >= TIMESTAMP '2023-08-06'
    EXCEPT
    SELECT adobe_date
    FROM viewing_records
    SEMI JOIN (FROM daily_dash WHERE account_entitlement = 'Premium') USING (adobe_date)
    GROUP BY ALL
    HAVING bool_and(loaded_at >= TIMESTAMP '2023-08-06' AND loaded_at::DATE - adobe_date > 1)
),
viewing AS (
    SELECT *, DATE '2023-08-06' AS run_day
    FROM ${premium_viewing} LEFT JOIN ${listed_durations} USING (display_name)
    WHERE adobe_date IN (FROM restated)
),
facts AS (FROM ${classified_viewing})
SELECT * FROM daily_dash
WHERE account_entitlement IS DISTINCT FROM 'Premium' OR adobe_date NOT IN (FROM restated)
UNION ALL BY NAME
SELECT * FROM ${daily_cells}
