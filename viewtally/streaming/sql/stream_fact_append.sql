WITH viewing AS (
    SELECT *, DATE '2023-08-06' AS run_day
    FROM ${premium_viewing} LEFT JOIN ${listed_durations} USING (display_name)
)
SELECT * FROM ${classified_viewing}
