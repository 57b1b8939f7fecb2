-- Hours played, ads included, to 2 decimals.
(round(sum(num_seconds_played_with_ads::DECIMAL(30, 6)) / 36) / 100)
