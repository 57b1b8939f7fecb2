WITH viewing AS (
    SELECT *, DATE '2023-08-02' AS run_day
    FROM ${premium_viewing} LEFT JOIN ${listed_durations} USING (display_name)
    WHERE adobe_date = DATE '2023-08-01'
),
facts AS (FROM ${facts_less_ad_hours})
SELECT * FROM daily_dash
UNION ALL BY NAME
SELECT * FROM ${daily_cells}
