-- The records that time a turn.
-- uses: records
SELECT * FROM records WHERE type = 'system' AND subtype = 'turn_duration'
