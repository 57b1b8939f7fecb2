WITH all_facts AS (${stream_fact_append}),
sides AS (
    SELECT 'stored' AS side, *
    FROM (${dash_relabel_content_types}) WHERE account_entitlement = 'Premium'
    UNION ALL BY NAME
    (WITH facts AS (FROM all_facts) SELECT 'built' AS side, * FROM ${daily_cells})
    UNION ALL BY NAME
    (WITH facts AS (
         SELECT * REPLACE (num_seconds_played_no_ads AS num_seconds_played_with_ads) FROM all_facts)
     SELECT 'backfill' AS side, * FROM ${daily_cells})
),
keyed AS (
    SELECT adobe_date, side, content_types, hours_watched::DECIMAL(18, 2) AS hours,
           (week, set_duration, devices, primary_genre, ad_pod_name,
            if(content_types IN ('TV-Others', 'Movies'), 'TV-Originals', content_types)) AS family,
           [content_start, ad_unit, ad_minutes_watched, hours_watched] AS measures,
           CASE side WHEN 'stored' THEN 1 WHEN 'built' THEN -1 ELSE 0 END AS sign
    FROM sides
),
families AS (
    SELECT adobe_date, family,
           bool_or(content_types = 'TV-Originals') AND min(sign) = -1 AND max(sign) = 1
           AND coalesce(sum(sign * measures[1]), 0) = 0
           AND abs(coalesce(sum(sign * measures[2]), 0)) <= 0.5 * sum(abs(sign))
           AND abs(coalesce(sum(sign * measures[3]), 0)) <= 0.5 * sum(abs(sign))
           AND 200 * least(
                   abs(coalesce(sum(sign * hours), 0)),
                   abs(coalesce(sum(if(sign = 1, hours, -hours)) FILTER (sign >= 0), 0))
               ) <= sum(abs(sign)) AS has_drifted
    FROM keyed
    GROUP BY ALL
),
cells AS (
    SELECT adobe_date, family, content_types, count(*) FILTER (side = 'stored') AS copies,
           min(measures) FILTER (side = 'stored') AS stored,
           min(measures) FILTER (side = 'built') AS built,
           min(measures) FILTER (side = 'backfill') AS backfill,
           sum(hours) FILTER (side = 'stored') AS stored_hours,
           sum(hours) FILTER (side = 'built') AS rebuilt_hours
    FROM keyed
    GROUP BY ALL
),
judged AS (
    SELECT *, CASE WHEN copies = 1 AND stored IS NOT DISTINCT FROM built THEN 'equal'
                   WHEN copies = 1 AND stored IS NOT DISTINCT FROM backfill THEN 'backfilled'
                   WHEN copies > 1 AND built IS NOT NULL THEN 'doubled'
                   WHEN has_drifted THEN 'relabelled'
                   WHEN copies = 0 THEN 'missing'
                   WHEN built IS NULL THEN 'surplus'
                   ELSE 'differing' END AS outcome
    FROM cells JOIN families USING (adobe_date, family)
)
SELECT adobe_date,
       count(*) FILTER (outcome = 'equal') AS equal_cells,
       count(*) FILTER (outcome = 'backfilled') AS backfilled_cells,
       count(*) FILTER (outcome = 'doubled') AS doubled_cells,
       count(*) FILTER (outcome = 'relabelled') AS relabelled_cells,
       count(*) FILTER (outcome = 'missing') AS missing_cells,
       count(*) FILTER (outcome = 'surplus') AS surplus_cells,
       count(*) FILTER (outcome = 'differing') AS differing_cells,
       sum(stored_hours)::DOUBLE AS stored_hours, sum(rebuilt_hours)::DOUBLE AS rebuilt_hours
FROM judged
GROUP BY ALL
