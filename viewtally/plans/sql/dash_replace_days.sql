WITH viewing AS (
    SELECT *, DATE '2023-08-02' AS run_day
    FROM ${premium_viewing} LEFT JOIN ${listed_durations} USING (display_name)
    WHERE adobe_date BETWEEN DATE '2023-07-30' AND DATE '2023-08-01'
),
facts AS (FROM ${classified_viewing})
SELECT * FROM daily_dash WHERE adobe_date NOT BETWEEN DATE '2023-07-30' AND DATE '2023-08-01'
UNION ALL BY NAME
SELECT * FROM ${daily_cells}
