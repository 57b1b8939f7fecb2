WITH cells AS (
    SELECT adobe_date, sum(ad_time_watched::DECIMAL(30, 6)) / 60 AS minutes, ${hours} AS hours,
           ${shown_hours} AS rounded_hours
    FROM fact_history
    GROUP BY adobe_date, account_entitlement, set_duration, devices, ${trimmed_genre},
             content_types, ad_pod_name
)
SELECT adobe_date, count(*) AS cell_count,
       sum(minutes) AS exact_minutes, sum(round(minutes)) AS shown_minutes,
       sum(hours) AS exact_hours, sum(rounded_hours) AS shown_hours,
       count(*) FILTER (minutes <> 0 AND round(minutes) = 0) AS vanished_cells
FROM cells
GROUP BY ALL
