-- The edited rules are stated as changes to what the standard rules are given and return.
WITH viewing AS (
    SELECT * REPLACE (
               if(device_name = 'Android Tablet', 'Mobile', devices) AS devices,
               if(lower(display_primary_genre) IN ('sports', 'news'), 'tv', display_primary_genre)
                   AS display_primary_genre,
               CASE set_duration WHEN 50 THEN 40 WHEN 150 THEN 120 ELSE set_duration END
                   AS set_duration),
           DATE '2023-08-06' AS run_day
    FROM ${premium_viewing} LEFT JOIN ${listed_durations} USING (display_name)
),
facts AS (
    SELECT * REPLACE (
               replace(content_types, 'TV-Wwe', 'TV-Wrestling') AS content_types,
               if(set_duration = 180, '180-209', ${duration_range}) AS set_duration)
    FROM ${classified_viewing}
)
SELECT * EXCLUDE (set_duration), set_duration FROM ${daily_cells}
