SELECT adobe_date, content_types, with_ads / 3600 AS hours_with_ads, no_ads / 3600 AS hours_no_ads,
       (with_ads - no_ads) / 3600 AS gap_hours,
       (with_ads - no_ads) / nullif(with_ads, 0) AS gap_share, one_sided_rows
FROM (SELECT adobe_date, lower(content_types) AS content_types,
             sum(num_seconds_played_with_ads) AS with_ads, sum(num_seconds_played_no_ads) AS no_ads,
             count(*) FILTER ((num_seconds_played_with_ads IS NULL)
                              <> (num_seconds_played_no_ads IS NULL)) AS one_sided_rows
      FROM fact_history
      GROUP BY ALL)
