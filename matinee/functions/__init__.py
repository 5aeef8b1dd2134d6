"""Column expressions for field parsing, text processing and scoring. All run in the JVM."""
