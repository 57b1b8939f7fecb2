-- The text range of set_duration.
CASE WHEN set_duration IN (20, 40) THEN set_duration || '-' || (set_duration + 19)
     WHEN set_duration IN (60, 90, 120, 210, 240) THEN set_duration || '-' || (set_duration + 29)
     ELSE set_duration::VARCHAR END
