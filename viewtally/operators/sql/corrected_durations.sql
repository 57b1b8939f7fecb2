-- The title lookup under lower-cased titles, with its known slip undone.
(SELECT display_name, if(set_duration = 50, 40, set_duration) AS set_duration
 FROM ${listed_durations})
