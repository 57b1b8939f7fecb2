WITH viewing AS (
    SELECT *, DATE '2023-06-05' AS run_day
    FROM ${premium_viewing} LEFT JOIN ${listed_durations} USING (display_name)
    WHERE adobe_date BETWEEN DATE '2023-05-13' AND DATE '2023-06-04'
)
SELECT * FROM ${classified_viewing}
UNION ALL BY NAME
SELECT * FROM fact_history
