"""Sampling and decoding of multiple distinct SentencePiece segmentations per text."""
