-- The week of adobe_date, counted from the year's first Sunday.
strftime(adobe_date, '%U')::INTEGER
