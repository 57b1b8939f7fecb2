WITH viewing AS (
    SELECT *, entitlement AS account_entitlement, NULL AS set_duration, DATE '2023-04-11' AS run_day
    FROM ${on_demand} JOIN ${snapshots} USING (adobe_tracking_id, adobe_date)
    WHERE entitlement = 'Premium' AND adobe_date BETWEEN DATE '2023-04-01' AND DATE '2023-04-10'
),
cells AS (
    SELECT adobe_date, account_entitlement, week, devices, ${trimmed_genre} AS primary_genre,
           legacy AS content_types, silver_ad_duration, ad_pod_name, ${cell_measures}
    FROM ${facts_less_ad_hours} AS facts JOIN ${spellings} ON modern = facts.content_types
    GROUP BY ALL
)
SELECT *, ${hourly_rates} FROM cells ORDER BY adobe_date DESC
