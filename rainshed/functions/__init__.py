"""Column expressions for text, numbers, times and JSON. All of them run inside the JVM."""
