WITH facts AS (FROM fact_history)
SELECT adobe_date,
       CASE WHEN facts.display_name IS NULL THEN 'no_title'
            WHEN facts.content_types IS NULL THEN 'no_label'
            WHEN label_rank > 1 THEN 'minor_label' ELSE 'kept' END AS outcome,
       count(*) AS record_count, sum(num_views_started)::BIGINT AS content_start, ${hours} AS hours
FROM facts
LEFT JOIN ${ranked_labels} AS ranked
    ON ranked.display_name = facts.display_name
   AND ranked.content_types = lower(facts.content_types)
GROUP BY ALL
