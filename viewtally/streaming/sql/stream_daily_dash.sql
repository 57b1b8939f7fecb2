WITH facts AS (${stream_fact_append})
SELECT * FROM ${daily_cells}
