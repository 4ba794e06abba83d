-- The parked vehicles estimated by rule.
-- uses: _demand_rules
SELECT site_id, ts, entering, staying, other_cars, demand, estimate FROM _demand_rules
