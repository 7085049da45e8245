"""Use suffix sorting to remove long byte substrings that already occur earlier in the corpus."""
