WITH entries AS (
    SELECT 'title_durations' AS list_name, lower(display_name) AS entry FROM title_durations
    UNION
    SELECT 'original_programs', lower(program) FROM original_programs
),
watched AS (SELECT display_name, count(*) AS record_count FROM ${on_demand} GROUP BY ALL)
SELECT list_name, display_name, min(entry) AS listed_as, record_count
FROM watched
JOIN entries ON regexp_replace(entry, ${padding_pattern}, '', 'g')
              = regexp_replace(display_name, ${padding_pattern}, '', 'g')
GROUP BY ALL
HAVING NOT bool_or(entry = display_name)
