WITH paused AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY adobe_tracking_id ORDER BY event_time)
              AS pause
    FROM ${on_demand}
    WHERE event_time IS NOT NULL
),
placed AS (
    SELECT *, max(event_time) FILTER (pause IS NULL OR pause > INTERVAL 1800 SECOND)
              OVER (PARTITION BY adobe_tracking_id ORDER BY event_time) AS session_start
    FROM paused
)
SELECT adobe_tracking_id, session_start, max(event_time) AS session_end, count(*) AS record_count,
       count(DISTINCT display_name) AS title_count, sum(ad_viewed) AS ad_units,
       sum(num_seconds_played_with_ads - num_seconds_played_no_ads) AS ad_seconds,
       sum(num_seconds_played_with_ads) AS played_seconds
FROM placed
GROUP BY ALL
