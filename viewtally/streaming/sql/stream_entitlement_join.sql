SELECT adobe_date, entitlement, count(*) AS record_count,
       sum(num_views_started)::BIGINT AS content_start, sum(ad_viewed) AS ad_units,
       ${hours} AS hours
FROM ${on_demand} JOIN (SELECT DISTINCT * FROM ${snapshots}) USING (adobe_tracking_id, adobe_date)
WHERE entitlement IS NOT NULL
GROUP BY ALL
