SELECT adobe_date,
       CASE WHEN adobe_tracking_id IS NULL THEN 'no_account'
            WHEN lower(consumption_type_detail) IS DISTINCT FROM 'vod' THEN 'not_vod'
            WHEN num_seconds_played_with_ads + num_seconds_played_no_ads IS NULL
                THEN 'missing_seconds'
            WHEN least(num_seconds_played_with_ads, num_seconds_played_no_ads) < 0
                THEN 'negative_seconds'
            WHEN num_seconds_played_with_ads < num_seconds_played_no_ads THEN 'negative_ad_time'
            WHEN isnan(promo_length) THEN 'bad_ad_length'
            ELSE 'accepted' END AS status,
       count(*) AS record_count,
       sum(num_views_started)::BIGINT AS content_start
FROM viewing_records
GROUP BY ALL
