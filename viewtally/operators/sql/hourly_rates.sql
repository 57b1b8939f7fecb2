-- The two rates of a displayed cell. Whole hundredths divide to an exact half where there is one.
coalesce(round(100 * round(100 * ad_unit) / nullif(round(100 * hours_watched), 0)) / 100, 0)
    AS ad_unit_per_hour,
coalesce(
    round(100 * round(100 * ad_minutes_watched) / nullif(round(100 * hours_watched), 0)) / 100, 0)
    AS ad_minutes_watched_per_hour
