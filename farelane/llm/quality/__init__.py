"""Document quality scoring based on text statistics."""
