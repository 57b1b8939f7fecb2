WITH facts AS (FROM fact_history)
SELECT * FROM ${daily_cells}
