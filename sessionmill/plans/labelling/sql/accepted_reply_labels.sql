-- uses: merge_reply_labels
SELECT * EXCLUDE (action) FROM merge_reply_labels WHERE action <> 'kept'
