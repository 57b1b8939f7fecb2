-- The labels of each title in the relation `facts`, ranked by displayed hours.
(SELECT *, dense_rank() OVER (PARTITION BY display_name ORDER BY hours_watched DESC NULLS LAST)
           ::INTEGER AS label_rank
 FROM (SELECT display_name, lower(content_types) AS content_types, count(*) AS record_count,
              ${shown_hours} AS hours_watched
       FROM facts
       GROUP BY ALL))
