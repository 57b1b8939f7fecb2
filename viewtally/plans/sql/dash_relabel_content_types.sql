SELECT daily_dash.* REPLACE (coalesce(modern, content_types) AS content_types)
FROM daily_dash LEFT JOIN ${spellings} ON legacy = content_types
