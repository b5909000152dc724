-- uses: logged_labels
SELECT session_id, line_no, * EXCLUDE (session_id, line_no), count(*) OVER same AS times_labelled
FROM logged_labels
WINDOW same AS (PARTITION BY session_id)
QUALIFY line_no = max(line_no) OVER same
