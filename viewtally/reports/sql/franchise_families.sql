WITH RECURSIVE tags AS (
    SELECT display_name, nullif(lower(franchise), '') AS tag, count(*) AS records
    FROM ${on_demand}
    WHERE display_name <> ''
    GROUP BY ALL
),
links AS (
    SELECT DISTINCT a.display_name AS title, b.display_name AS neighbour
    FROM tags AS a JOIN tags AS b USING (tag)
),
reachable (display_name, family) AS (
    SELECT DISTINCT display_name, display_name FROM tags
    UNION
    SELECT neighbour, family FROM reachable JOIN links ON title = display_name
    WHERE family < neighbour
)
SELECT display_name, family, count(*) OVER whole_family AS family_titles,
       sum(records) OVER whole_family::BIGINT AS family_records
FROM (SELECT display_name, min(family) AS family FROM reachable GROUP BY ALL)
JOIN (SELECT display_name, sum(records) AS records FROM tags GROUP BY ALL) USING (display_name)
WINDOW whole_family AS (PARTITION BY family)
