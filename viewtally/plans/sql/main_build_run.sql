WITH facts AS (${fact_table_build})
SELECT * FROM ${daily_cells}
