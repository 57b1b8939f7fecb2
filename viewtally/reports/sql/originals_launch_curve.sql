WITH launches AS (
    SELECT lower(program) AS program, min(base_date) AS launch FROM original_programs GROUP BY ALL
),
kept AS (
    SELECT *, min(launch_week) OVER (PARTITION BY program, adobe_tracking_id) AS first_week
    FROM (SELECT *, ((adobe_date - launch) // 7)::INTEGER AS launch_week
          FROM ${on_demand} JOIN launches ON program = display_name AND adobe_date >= launch)
),
weeks AS (
    SELECT program, launch_week, count(DISTINCT adobe_tracking_id) AS account_count,
           count(DISTINCT adobe_tracking_id) FILTER (first_week = launch_week) AS new_accounts,
           sum(ad_viewed) AS ad_units, ${hours} AS hours
    FROM kept
    GROUP BY ALL
)
SELECT program, launch_week, account_count, new_accounts,
       sum(new_accounts) OVER (PARTITION BY program ORDER BY launch_week)::BIGINT AS total_accounts,
       ad_units, hours
FROM weeks
