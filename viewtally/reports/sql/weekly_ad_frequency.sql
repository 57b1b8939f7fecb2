WITH accounts AS (
    SELECT ${week_start} AS week_start, adobe_tracking_id, sum(coalesce(ad_viewed, 0)) AS ads
    FROM ${on_demand}
    GROUP BY ALL
)
SELECT *, account_count / sum(account_count) OVER (PARTITION BY week_start) AS account_share
FROM (SELECT week_start,
             CASE WHEN ads <= 0 THEN 'none' WHEN ads < 10 THEN 'under 10'
                  WHEN ads < 30 THEN 'under 30' WHEN ads < 100 THEN 'under 100'
                  ELSE '100 or more' END AS frequency_band,
             count(*) AS account_count, sum(ads) AS ad_units
      FROM accounts
      GROUP BY ALL)
