SELECT *, count(*) OVER cell AS load_count
FROM daily_dash
WINDOW cell AS (PARTITION BY adobe_date, account_entitlement, week, set_duration, devices,
                             primary_genre, content_types, ad_pod_name)
QUALIFY 1 = row_number() OVER (
    cell ORDER BY hours_watched DESC NULLS LAST, content_start DESC NULLS LAST,
                  ad_unit DESC NULLS LAST, ad_minutes_watched DESC NULLS LAST)
