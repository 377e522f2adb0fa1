-- The quarantine.
-- uses: judged_lines
SELECT * EXCLUDE (field) FROM judged_lines WHERE reason NOTNULL
