WITH breaks AS (
    SELECT DISTINCT adobe_tracking_id, display_name, adobe_date, epoch_us(event_time) AS micros
    FROM ${on_demand}
    WHERE ad_viewed > 0 AND event_time IS NOT NULL AND display_name IS NOT NULL
),
gaps AS (
    SELECT display_name, (lead(micros) OVER in_order - micros) / 1e6 AS gap
    FROM breaks
    WINDOW in_order AS (PARTITION BY adobe_tracking_id, display_name, adobe_date ORDER BY micros)
)
SELECT display_name, count(*) AS gap_count, avg(gap) AS mean_gap, median(gap) AS median_gap,
       min(gap) AS min_gap
FROM gaps
WHERE gap IS NOT NULL
GROUP BY ALL
