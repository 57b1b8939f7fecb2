-- The class of device_name.
CASE WHEN device_name = 'Www' THEN 'Web'
     WHEN device_name IN ('Ios Mobile', 'Amazon Fire Tablet', 'Android Mobile') THEN 'Mobile'
     ELSE 'TV' END
