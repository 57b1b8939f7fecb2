WITH raw AS (
    SELECT adobe_date, sum(coalesce(num_views_started, 0))::BIGINT AS raw_starts
    FROM ${premium_viewing}
    WHERE lower(franchise) = 'wwe'
    GROUP BY ALL
),
dash AS (
    SELECT adobe_date, sum(coalesce(content_start, 0))::BIGINT AS dash_starts
    FROM daily_dash
    WHERE account_entitlement = 'Premium' AND lower(content_types) = 'tv-wwe'
    GROUP BY ALL
)
SELECT *, coalesce(dash_starts, 0) - coalesce(raw_starts, 0) AS difference,
       CASE WHEN dash_starts IS NULL THEN 'raw_only' WHEN raw_starts IS NULL THEN 'dash_only'
            WHEN raw_starts = dash_starts THEN 'equal' ELSE 'different' END AS status
FROM raw FULL JOIN dash USING (adobe_date)
