-- The vehicles of emergency patients and ward visitors.
-- uses: _demand_rules
SELECT site_id, ts, emergency_cars, visitor_cars FROM _demand_rules
