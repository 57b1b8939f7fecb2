WITH records AS (FROM ${on_demand} WHERE display_name IS NOT NULL AND event_time IS NOT NULL),
times AS (
    SELECT *, lead(event_time) OVER (
               PARTITION BY adobe_tracking_id, display_name ORDER BY event_time) AS next_time
    FROM (SELECT DISTINCT adobe_tracking_id, display_name, event_time FROM records)
),
breaks AS (
    SELECT adobe_tracking_id, display_name, event_time, promo_video_position AS ad_pod_name,
           least(30 * floor((num_seconds_played_with_ads - num_seconds_played_no_ads) / 30), 240)
               ::INTEGER AS seconds_from,
           bool_or(
               (regexp_matches(lower(trim(promo_video_position, ' ')), '^pre[ _-]?roll')
                   AND num_seconds_played_no_ads > 0)
               OR round(epoch(next_time - event_time) - num_seconds_played_with_ads, 6) <= 1800
           ) IS NOT TRUE AS is_stop
    FROM records JOIN times USING (adobe_tracking_id, display_name, event_time)
    WHERE num_seconds_played_with_ads > num_seconds_played_no_ads
    GROUP BY ALL
)
SELECT ad_pod_name, seconds_from, count(*) AS break_count, count(*) FILTER (is_stop) AS stop_count,
       avg(is_stop::INTEGER) AS stop_rate
FROM breaks
GROUP BY ALL
