-- display_primary_genre with a capital at the start of each word.
CASE WHEN display_primary_genre = '' THEN '' ELSE list_aggregate(
    list_transform(
        string_split(lower(display_primary_genre), ''),
        lambda letter, i: CASE
            WHEN i = 1
              OR regexp_matches(display_primary_genre[i - 1], ${padding_pattern})
              OR contains('[](){}/|\<>!?@"^#$&~_,.:;*%+-', display_primary_genre[i - 1])
            THEN upper(letter) ELSE letter END),
    'string_agg', '') END
