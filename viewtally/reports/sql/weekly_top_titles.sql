WITH titles AS (
    SELECT ${week_start} AS week_start, devices, display_name,
           sum(ad_time_watched::DECIMAL(30, 6)) AS seconds
    FROM fact_history
    WHERE display_name IS NOT NULL AND ad_time_watched IS NOT NULL
    GROUP BY ALL
)
SELECT week_start, devices, display_name,
       rank() OVER (chart ORDER BY seconds DESC)::INTEGER AS title_rank, seconds / 60 AS ad_minutes,
       seconds / nullif(sum(seconds) OVER chart, 0) AS minute_share
FROM titles
WINDOW chart AS (PARTITION BY week_start, devices)
QUALIFY title_rank <= 10
