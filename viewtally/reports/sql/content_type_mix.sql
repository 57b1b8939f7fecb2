SELECT *, hours / nullif(sum(hours) OVER (), 0) AS hours_share
FROM (SELECT content_types AS stored_label, ${content_type} AS content_type,
             count(*) AS record_count, ${hours} AS hours
      FROM fact_history
      GROUP BY ALL)
