-- The content type of a row with franchise, display_primary_genres and secondary_genre.
CASE WHEN lower(franchise) = 'wwe' THEN 'TV-Wwe'
     WHEN secondary_genre = 'Tv-original' THEN 'TV-Originals'
     WHEN lower(display_primary_genres) = 'tv' AND secondary_genre IN ('Sports', 'Kids')
         THEN 'TV-' || secondary_genre
     WHEN lower(display_primary_genres) = 'movies' AND secondary_genre IS NOT NULL
         THEN if(secondary_genre = 'Kids', 'Movies-Kids', 'Movies')
     ELSE 'TV-Others' END
