-- The assistant records that a real model wrote.
-- uses: records
SELECT * FROM records WHERE type = 'assistant' AND model NOT IN ('', '<synthetic>')
