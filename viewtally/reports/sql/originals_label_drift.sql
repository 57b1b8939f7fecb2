WITH judged AS (
    SELECT display_name,
           EXISTS (FROM original_programs
                   WHERE lower(program) = display_name
                     AND adobe_date + 1 - base_date BETWEEN 1 AND 5) AS timely,
           EXISTS (FROM original_programs
                   WHERE lower(program) = display_name
                     AND DATE '2023-08-06' - base_date BETWEEN 1 AND 5) AS rebuilt
    FROM ${on_demand}
    WHERE ${genre_theme} IS NULL
)
SELECT display_name, count(*) AS record_count, count(*) FILTER (timely AND rebuilt) AS kept_rows,
       count(*) FILTER (timely AND NOT rebuilt) AS lost_rows,
       count(*) FILTER (rebuilt AND NOT timely) AS gained_rows
FROM judged
GROUP BY ALL
HAVING bool_or(timely OR rebuilt)
