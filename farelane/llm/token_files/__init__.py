"""Compact binary files of token ids with random access for training."""
