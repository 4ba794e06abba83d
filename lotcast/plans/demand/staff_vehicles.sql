-- The staff vehicles in each slot.
-- uses: _demand_rules
SELECT site_id, ts, day_kind, staff_cars FROM _demand_rules
