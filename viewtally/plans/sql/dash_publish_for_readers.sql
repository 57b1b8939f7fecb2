SELECT 'title' AS table_name, * RENAME (content_type AS content_types) FROM (${title_dash_build})
UNION ALL BY NAME
SELECT 'daily' AS table_name, * FROM (${dash_relabel_content_types})
