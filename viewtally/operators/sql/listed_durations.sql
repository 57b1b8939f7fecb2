-- The title lookup under lower-cased titles.
(SELECT lower(display_name) AS display_name, set_duration FROM title_durations)
