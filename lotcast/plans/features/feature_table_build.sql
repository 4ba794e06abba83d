-- The feature rows, labelled with the estimate of parked vehicles.
-- uses: _filled_slots as _slots, _demand_rules
SELECT _slots.*, estimate AS parked FROM _slots JOIN _demand_rules USING (site_id, ts)
