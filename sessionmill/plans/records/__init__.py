"""Transform schemaless raw rows into typed, deduplicated records."""
