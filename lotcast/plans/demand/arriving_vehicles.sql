-- The vehicles that patients bring to each slot.
-- uses: _demand_rules
SELECT site_id, ts, visits, car_share::DOUBLE AS car_share, is_restricted, arrivals FROM _demand_rules
