"""Ingestion of delivered files into the typed trip table."""
