"""Models trained on the logs: session flags, turn durations, topics and outliers."""
