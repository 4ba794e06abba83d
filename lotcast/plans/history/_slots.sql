-- The labelled slots, each once.
SELECT DISTINCT * FROM slot_history
