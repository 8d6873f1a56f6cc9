"""Column expressions for parsing dirty text, JSON, dates and numbers. All run inside the JVM."""
