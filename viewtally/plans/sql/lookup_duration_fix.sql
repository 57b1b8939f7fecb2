SELECT display_name, if(set_duration = 50, 40, set_duration) AS set_duration FROM title_durations
