"""Detection of exact and fuzzy matches of benchmark items in training documents."""
