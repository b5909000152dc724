-- The lines that the accepted scans load.
-- uses: valid_lines
SELECT * FROM valid_lines WHERE accepted
