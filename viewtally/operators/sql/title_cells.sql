-- The title cells of the relation `facts`, for each title's top labels only.
(SELECT adobe_date, account_entitlement, week, display_name, set_duration, devices,
        ${trimmed_genre} AS primary_genre, coalesce(modern, lower(content_types)) AS content_type,
        ad_pod_name, ${cell_measures}
 FROM facts
 SEMI JOIN ${ranked_labels} AS ranked
     ON ranked.label_rank = 1
    AND ranked.display_name = facts.display_name
    AND ranked.content_types = lower(facts.content_types)
 LEFT JOIN ${spellings} ON lower(modern) = lower(facts.content_types)
 GROUP BY ALL)
