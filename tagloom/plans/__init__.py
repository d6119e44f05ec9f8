"""Physical building blocks: skew-safe joins, size-checked broadcasts and
distributed ranking, expressed with the DataFrame API."""
