-- The relation `viewing` with its secondary genre as of its column run_day.
(SELECT *, coalesce(${genre_theme}, if(EXISTS (
            SELECT 1 FROM original_programs
            WHERE lower(program) = viewing.display_name AND run_day - base_date BETWEEN 1 AND 5),
        'Tv-original', 'Others')) AS secondary_genre
 FROM viewing)
