-- The user and assistant records.
-- uses: records
SELECT * FROM records WHERE type IN ('user', 'assistant')
