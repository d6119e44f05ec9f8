"""Catalog operators: cleaning, search, ranked search, merges, folds and statistics."""
