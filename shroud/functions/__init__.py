"""Column expressions: hashing and masking, text, parsing and JSON payload typing."""
