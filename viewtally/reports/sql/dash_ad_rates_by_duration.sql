SELECT *, ${hourly_rates}
FROM (SELECT date_trunc('month', adobe_date)::DATE AS month_start,
             ${duration_range} AS duration_range, devices,
             sum(round(100 * ad_unit)) / 100 AS ad_unit,
             sum(round(100 * ad_minutes_watched)) / 100 AS ad_minutes_watched,
             sum(round(100 * hours_watched)) / 100 AS hours_watched
      FROM daily_dash
      WHERE account_entitlement = 'Premium'
      GROUP BY ALL)
