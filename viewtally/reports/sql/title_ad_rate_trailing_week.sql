SELECT *, coalesce(ad_minutes / nullif(hours, 0), 0) AS ad_minutes_per_hour
FROM (SELECT days.display_name, days.adobe_date,
             count(DISTINCT facts.adobe_date)::INTEGER AS active_days,
             sum(ad_time_watched) / 60 AS ad_minutes, ${hours} AS hours
      FROM (SELECT DISTINCT display_name, adobe_date FROM fact_history) AS days
      JOIN fact_history AS facts
          ON facts.display_name = days.display_name
         AND facts.adobe_date BETWEEN days.adobe_date - 6 AND days.adobe_date
      GROUP BY ALL)
