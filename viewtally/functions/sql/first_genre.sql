-- The first non-empty entry of display_secondary_genre.
list_filter(regexp_split_to_array(lower(display_secondary_genre), '[;,&]'), lambda g: g <> '')[1]
