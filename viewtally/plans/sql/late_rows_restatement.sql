SELECT adobe_date, display_name, if(bool_and(is_late), 'insert', 'update') AS action,
       count(*) AS record_count, count(*) FILTER (is_late) AS late_count,
       sum(num_seconds_played_with_ads) FILTER (NOT is_late) / 3600 AS hours_before,
       ${hours} AS hours_after
FROM (SELECT *, loaded_at::DATE > adobe_date + 1 AS is_late FROM ${on_demand})
GROUP BY adobe_date, display_name
HAVING bool_or(is_late)
