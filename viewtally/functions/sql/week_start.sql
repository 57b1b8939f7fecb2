-- The Sunday on or before adobe_date.
(adobe_date - dayofweek(adobe_date)::INTEGER)
