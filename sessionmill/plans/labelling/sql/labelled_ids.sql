-- uses: logged_labels
SELECT DISTINCT session_id FROM logged_labels
