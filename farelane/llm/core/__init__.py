"""Shared utilities for corpus operators: array helpers, Arrow batches, document identity and word splitting."""
