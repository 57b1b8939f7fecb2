-- primary_genre without white space at its ends.
regexp_replace(primary_genre, ${padding_pattern}, '', 'g')
