"""Column expressions for JSON, timestamps, paths and numbers. All of them run in the JVM."""
