"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints."""
