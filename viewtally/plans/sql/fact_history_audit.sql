WITH checked AS (
    SELECT adobe_date,
           week IS DISTINCT FROM ${sunday_week} AS in_week,
           primary_genre IS DISTINCT FROM ${first_genre} AS in_genre,
           silver_ad_duration IS DISTINCT FROM ${ad_length} AS in_ad_length,
           ad_time_watched IS DISTINCT FROM num_seconds_played_with_ads - num_seconds_played_no_ads
               AS in_ad_time
    FROM fact_history
)
SELECT adobe_date, count(*) AS record_count,
       count(*) FILTER (in_week) AS bad_week, count(*) FILTER (in_genre) AS bad_genre,
       count(*) FILTER (in_ad_length) AS bad_ad_length, count(*) FILTER (in_ad_time) AS bad_ad_time,
       count(*) FILTER (in_week OR in_genre OR in_ad_length OR in_ad_time) AS bad_rows
FROM checked
GROUP BY ALL
