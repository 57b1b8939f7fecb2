-- On-demand viewing of known accounts, with lower-cased titles and device classes.
(SELECT * REPLACE (lower(display_name) AS display_name), ${device_class} AS devices
 FROM viewing_records
 WHERE adobe_tracking_id IS NOT NULL AND lower(consumption_type_detail) = 'vod')
