-- uses: accepted_reply_labels
FROM accepted_reply_labels
