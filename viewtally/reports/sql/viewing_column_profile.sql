WITH names AS (
    SELECT column_name FROM (DESCRIBE viewing_records) WHERE column_type = 'VARCHAR'
),
texts AS (
    SELECT column_name, text, regexp_replace(text, ${padding_pattern}, '', 'g') AS trimmed
    FROM viewing_records
    UNPIVOT (text FOR column_name IN (
        adobe_tracking_id, device_name, display_primary_genre, display_secondary_genre, franchise,
        display_name, promo_video_position, consumption_type_detail))
)
SELECT column_name, (SELECT count(*) FROM viewing_records) - count(text) AS null_count,
       count(*) FILTER (text = '') AS empty_count,
       count(*) FILTER (regexp_matches(text, ${padding_pattern})) AS padded_count,
       count(DISTINCT text) AS distinct_count, count(DISTINCT lower(trimmed)) AS folded_count,
       max(length(text))::INTEGER AS max_length
FROM names LEFT JOIN texts USING (column_name)
GROUP BY column_name
