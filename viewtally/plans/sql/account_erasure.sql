WITH facts AS (FROM fact_history ANTI JOIN erasure_requests USING (adobe_tracking_id)),
erased AS (FROM fact_history SEMI JOIN erasure_requests USING (adobe_tracking_id))
SELECT *, adobe_date IN (SELECT adobe_date FROM erased) AS restated FROM ${daily_cells}
