WITH reached AS (
    SELECT DISTINCT adobe_tracking_id, adobe_date FROM ${on_demand} WHERE ad_viewed > 0
),
aged AS (
    SELECT days.adobe_date, adobe_tracking_id, days.adobe_date - reached.adobe_date AS age
    FROM (SELECT DISTINCT adobe_date FROM reached) AS days
    JOIN reached ON reached.adobe_date BETWEEN days.adobe_date - 27 AND days.adobe_date
)
SELECT adobe_date, count(DISTINCT adobe_tracking_id) FILTER (age < 1) AS reach_1d,
       count(DISTINCT adobe_tracking_id) FILTER (age < 7) AS reach_7d,
       count(DISTINCT adobe_tracking_id) AS reach_28d
FROM aged
GROUP BY ALL
