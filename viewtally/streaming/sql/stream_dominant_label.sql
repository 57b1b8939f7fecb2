WITH facts AS (FROM fact_history)
SELECT * EXCLUDE (label_rank)
FROM ${ranked_labels}
WHERE label_rank = 1 AND display_name IS NOT NULL AND content_types IS NOT NULL
