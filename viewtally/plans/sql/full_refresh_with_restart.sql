WITH viewing AS (
    SELECT *, DATE '2023-08-06' AS run_day
    FROM ${premium_viewing} LEFT JOIN ${corrected_durations} USING (display_name)
),
facts AS (FROM ${classified_viewing} UNION ALL BY NAME FROM fact_history)
SELECT * FROM ${title_cells}
