"""Column expressions: times, flags, text and record encodings."""
