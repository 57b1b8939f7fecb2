WITH watched AS (
    SELECT display_name, count(*) AS record_count
    FROM ${on_demand}
    WHERE display_name IS NOT NULL
    GROUP BY ALL
),
covered AS (
    SELECT watched.display_name, record_count, count(listed.display_name) AS lookup_rows,
           count(DISTINCT set_duration) AS duration_count
    FROM watched
    LEFT JOIN ${listed_durations} AS listed ON listed.display_name = watched.display_name
    GROUP BY ALL
)
SELECT *, if(lookup_rows = 0, 0, record_count * (lookup_rows - 1)) AS extra_rows,
       CASE WHEN duration_count = 0 THEN 'missing' WHEN duration_count > 1 THEN 'conflicting'
            WHEN lookup_rows > 1 THEN 'repeated' ELSE 'ok' END AS status
FROM covered
