-- The patients who come in each slot.
-- uses: _demand_rules
SELECT site_id, ts, no_show_rate::DOUBLE AS no_show_rate, attended, walk_ins, visits FROM _demand_rules
