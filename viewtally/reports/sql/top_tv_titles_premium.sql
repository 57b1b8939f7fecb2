WITH titles AS (
    SELECT display_name, count(DISTINCT adobe_tracking_id) AS account_count, ${hours} AS hours
    FROM ${premium_viewing}
    WHERE lower(display_primary_genre) = 'tv' AND display_name IS NOT NULL
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY account_count DESC, display_name)::INTEGER AS title_rank, *,
       EXISTS (FROM ${listed_durations} AS listed WHERE listed.display_name = titles.display_name)
           AS in_lookup
FROM titles
QUALIFY title_rank <= 100
