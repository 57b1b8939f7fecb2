WITH earlier AS (
    WITH facts AS (FROM fact_history WHERE adobe_date < DATE '2023-03-25')
    SELECT * FROM ${title_cells}
),
later AS (${title_dash_build})
SELECT *, 'kept' AS action FROM (FROM earlier INTERSECT FROM later)
UNION ALL
SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM later)
UNION ALL
SELECT *, 'added' FROM (FROM later EXCEPT FROM earlier)
