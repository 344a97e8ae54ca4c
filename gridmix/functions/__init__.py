"""Column-level helpers: exact sums, rounding, label lookups and text formatting."""
