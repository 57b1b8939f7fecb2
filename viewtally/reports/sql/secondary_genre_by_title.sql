WITH viewing AS (SELECT *, DATE '2023-08-01' AS run_day FROM ${on_demand})
SELECT display_name, secondary_genre, count(*) AS record_count, ${hours} AS hours
FROM ${themed_viewing}
GROUP BY ALL
