-- On-demand viewing of accounts that were Premium that day.
(SELECT *, 'Premium' AS account_entitlement
 FROM ${on_demand}
 SEMI JOIN (FROM ${snapshots} WHERE entitlement = 'Premium') USING (adobe_tracking_id, adobe_date))
