-- uses: logged_labels
SELECT * EXCLUDE (line_no)
FROM logged_labels
QUALIFY line_no = max(line_no) OVER (PARTITION BY session_id)
