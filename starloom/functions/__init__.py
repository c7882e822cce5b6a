"""Column expressions: parsing, CSV text, digests and comparisons. All run inside the JVM."""
