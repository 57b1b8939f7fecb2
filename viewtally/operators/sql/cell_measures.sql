-- The four displayed measures of a cell.
sum(num_views_started)::BIGINT AS content_start,
round(sum(ad_viewed::DECIMAL(30, 6)))::DOUBLE AS ad_unit,
round(sum(ad_time_watched::DECIMAL(30, 6)) / 60) AS ad_minutes_watched,
${shown_hours} AS hours_watched
