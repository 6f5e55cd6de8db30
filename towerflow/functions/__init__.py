"""Column expressions: payload decoding, time buckets and record checks."""
