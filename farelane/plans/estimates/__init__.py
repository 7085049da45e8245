"""Approximate queries based on sketches and sampling."""
