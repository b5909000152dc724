"""Session viewer jobs: session index, transcripts, search and safe export."""
