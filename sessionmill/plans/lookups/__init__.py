"""Short, common log queries that also serve as examples for writing custom ones."""
