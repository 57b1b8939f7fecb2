SELECT adobe_date, count(*) AS record_count, count(DISTINCT adobe_tracking_id) AS account_count,
       max(loaded_at) AS last_loaded_at
FROM ${premium_viewing} ANTI JOIN daily_dash USING (adobe_date)
GROUP BY ALL
