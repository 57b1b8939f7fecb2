SELECT * EXCLUDE (set_duration), ${duration_range} AS set_duration FROM daily_dash
