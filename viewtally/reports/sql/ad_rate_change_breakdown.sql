WITH segments AS (
    SELECT date_trunc('month', adobe_date)::DATE AS month_start,
           {'tier': account_entitlement, 'devices': devices, 'label': lower(content_types)}
               AS segment,
           coalesce(sum(ad_time_watched), 0) AS ads,
           sum(num_seconds_played_with_ads::DECIMAL(30, 6))::DOUBLE AS played
    FROM fact_history
    GROUP BY ALL
    HAVING played > 0
),
later AS (
    SELECT month_start, segment, played / sum(played) OVER (PARTITION BY month_start) AS part,
           60 * ads / played AS minutes
    FROM segments
),
earlier AS (SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start) FROM later)
SELECT month_start, segment.tier AS account_entitlement, segment.devices AS devices,
       segment.label AS content_types,
       coalesce(earlier.part, 0) AS previous_share, coalesce(later.part, 0) AS share,
       coalesce(earlier.minutes, later.minutes) AS previous_rate,
       coalesce(later.minutes, earlier.minutes) AS rate,
       (rate - previous_rate) * (share + previous_share) / 2 AS rate_effect,
       (share - previous_share) * (rate + previous_rate) / 2 AS mix_effect
FROM earlier FULL JOIN later USING (month_start, segment)
WHERE month_start IN (SELECT month_start FROM earlier INTERSECT SELECT month_start FROM later)
