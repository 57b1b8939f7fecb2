-- The daily cells of the relation `facts`.
(SELECT adobe_date, account_entitlement, ${sunday_week} AS week, set_duration, devices,
        ${trimmed_genre} AS primary_genre, content_types, ad_pod_name, ${cell_measures}
 FROM facts
 GROUP BY ALL)
