WITH breaks AS (
    SELECT *, sum(seconds::DECIMAL(30, 6))
              OVER (PARTITION BY adobe_tracking_id, adobe_date ORDER BY event_time) AS so_far
    FROM (SELECT *, num_seconds_played_with_ads - num_seconds_played_no_ads AS seconds
          FROM ${on_demand})
    WHERE seconds > 0 AND event_time IS NOT NULL
)
SELECT adobe_tracking_id, adobe_date, sum(seconds) AS ad_seconds, count(*) AS break_count,
       min(event_time) FILTER (so_far > 600) AS crossed_at
FROM breaks
GROUP BY ALL
HAVING max(so_far) > 600
