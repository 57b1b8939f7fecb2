-- Tier snapshots, keyed like viewing.
(SELECT adobe_tracking_id, report_date AS adobe_date, entitlement FROM account_days)
