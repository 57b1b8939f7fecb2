-- Unrounded hours played, ads included.
(sum(num_seconds_played_with_ads::DECIMAL(30, 6)) / 3600)
