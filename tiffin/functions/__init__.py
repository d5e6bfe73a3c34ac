"""Column expressions for JSON payloads, timezone-naive timestamps and monetary amounts."""
