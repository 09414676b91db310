"""JVM-side column expressions for JSON and CSV parsing, UTC date arithmetic and numeric operations."""
