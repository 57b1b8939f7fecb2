WITH days AS (
    SELECT adobe_tracking_id, adobe_date,
           sum((num_seconds_played_with_ads - num_seconds_played_no_ads)::DECIMAL(30, 6)) / 60
               AS minutes
    FROM ${on_demand}
    WHERE num_seconds_played_with_ads > num_seconds_played_no_ads
    GROUP BY ALL
)
SELECT *, lost_minutes / ad_minutes AS lost_share
FROM (SELECT ${week_start} AS week_start, cap_minutes, count(*) AS viewer_days,
             count(*) FILTER (minutes > cap_minutes) AS capped_days, sum(minutes) AS ad_minutes,
             sum(greatest(minutes - cap_minutes, 0)) AS lost_minutes
      FROM (SELECT *, unnest([5, 10, 15, 20, 30]) AS cap_minutes FROM days)
      GROUP BY ALL)
