SELECT display_primary_genres, ${trimmed_genre} AS primary_genre, count(*) AS record_count,
       count(DISTINCT display_name) AS title_count, ${hours} AS hours
FROM (SELECT *, ${capitalised_genre} AS display_primary_genres, ${first_genre} AS primary_genre
      FROM ${on_demand})
GROUP BY ALL
