SELECT adobe_date, account_entitlement, week, display_name, set_duration, devices, primary_genre,
       content_types, ad_pod_name, adobe_date < DATE '2023-06-05' - 90 AS archived,
       count(*) AS record_count, sum(num_views_started)::BIGINT AS content_start,
       sum(ad_viewed) AS ad_units, sum(ad_time_watched) AS ad_seconds,
       sum(num_seconds_played_with_ads) AS played_seconds
FROM fact_history
GROUP BY ALL
