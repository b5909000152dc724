"""The 23 standard reports on activity, token usage, tools, turn durations and git operations."""
