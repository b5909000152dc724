FROM session_digests WHERE length(conversation) > 50
