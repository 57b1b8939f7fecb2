-- The theme that display_secondary_genre mentions, if any.
CASE WHEN regexp_matches(lower(display_secondary_genre), '(?s)sport|premier.*league') THEN 'Sports'
     WHEN contains(lower(display_secondary_genre), 'kids') THEN 'Kids'
     WHEN contains(lower(display_secondary_genre), 'wwe') THEN 'WWE' END
