-- The fact columns of the relation `viewing`, which has a tier, a set_duration and a run_day.
(SELECT adobe_tracking_id, adobe_date, ${sunday_week} AS week, devices,
        display_primary_genres, ${first_genre} AS primary_genre, secondary_genre,
        num_views_started, display_secondary_genre, franchise, display_name, set_duration,
        ad_viewed, ad_served, promo_length, ${ad_length} AS silver_ad_duration,
        promo_video_position AS ad_pod_name, num_seconds_played_with_ads, num_seconds_played_no_ads,
        ${content_type} AS content_types, account_entitlement,
        num_seconds_played_with_ads - num_seconds_played_no_ads AS ad_time_watched
 FROM (SELECT *, ${capitalised_genre} AS display_primary_genres FROM ${themed_viewing}))
