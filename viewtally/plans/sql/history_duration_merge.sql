WITH settled AS (
    SELECT display_name AS title, min(set_duration) AS known_duration
    FROM ${corrected_durations}
    GROUP BY ALL
    HAVING count(DISTINCT set_duration) = 1
)
SELECT fact_history.* REPLACE (coalesce(known_duration, set_duration) AS set_duration)
FROM fact_history LEFT JOIN settled ON title = lower(display_name)
