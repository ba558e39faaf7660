"""Column expressions shared by the jobs: strict JSON decoding, UTC time arithmetic and null-aware aggregates."""
