"""Threads, branches and session families derived from the parent links between records."""
