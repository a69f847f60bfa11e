"""Column expressions: list-text parsing, periods, buckets, rounding and distribution functions."""
