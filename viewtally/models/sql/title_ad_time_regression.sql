WITH points AS (
    SELECT display_name, sum(num_seconds_played_no_ads::DECIMAL(30, 6)) / 3600 AS x,
           sum(ad_time_watched::DECIMAL(30, 6)) / 60 AS y
    FROM fact_history
    WHERE adobe_tracking_id IS NOT NULL AND display_name IS NOT NULL
      AND ad_time_watched + num_seconds_played_no_ads IS NOT NULL
    GROUP BY display_name, adobe_tracking_id, adobe_date
)
SELECT display_name, count(*) AS point_count, regr_slope(y, x) AS minutes_per_hour,
       regr_intercept(y, x) AS base_minutes, if(min(y) < max(y), regr_r2(y, x), NULL) AS r_squared
FROM points
GROUP BY ALL
HAVING count(*) >= 10 AND min(x) < max(x)
