SELECT *, ad_units / nullif(sum(ad_units) OVER (PARTITION BY view_year, week), 0) AS unit_share
FROM (SELECT view_year, week, silver_ad_duration, count(*) AS record_count,
             sum(ad_viewed) AS ad_units
      FROM (SELECT year(adobe_date)::INTEGER AS view_year, ${sunday_week} AS week,
                   ${ad_length} AS silver_ad_duration, ad_viewed
            FROM ${on_demand})
      GROUP BY ALL)
