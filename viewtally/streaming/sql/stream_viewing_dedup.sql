SELECT adobe_date, count(*) AS record_count, sum(num_views_started)::BIGINT AS content_start,
       sum(ad_viewed) AS ad_units, ${hours} AS hours
FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM viewing_records)
GROUP BY ALL
