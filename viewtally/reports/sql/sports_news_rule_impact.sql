SELECT display_name, 'TV-' || secondary_genre AS new_label, count(*) AS record_count,
       ${hours} AS hours, sum(ad_time_watched) / 60 AS ad_minutes
FROM fact_history
WHERE lower(display_primary_genres) IN ('sports', 'news')
  AND secondary_genre IN ('Sports', 'Kids')
  AND lower(franchise) IS DISTINCT FROM 'wwe'
GROUP BY ALL
